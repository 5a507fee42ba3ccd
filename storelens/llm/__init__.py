"""Preparing text for language-model training: cleaning, filtering, scoring and packing.

Operators take a DataFrame of documents (``doc_id``, ``text`` and any other columns) or pages
and return a DataFrame. What they write in between goes to fresh folders under the session's
shared checkpoint folder, so a lost executor costs a retry, never a result.
"""
