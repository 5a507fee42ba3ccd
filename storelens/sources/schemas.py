"""Declared schemas of the store's source tables and of the tables the jobs write.

Ids are 64-bit integers, money is ``decimal(10,2)`` so that sums and comparisons are exact,
and times are zoneless (``timestamp_ntz``) so that no session time zone can shift them.
Every column is nullable: the sources are dirty and the operators must say what they do
with a missing value rather than rely on the file to forbid it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_ID = LongType()
_TEXT = StringType()
_INT = IntegerType()
_TS = TimestampNTZType()

EMPLOYEE = _struct(
    ("EmployeeId", _ID), ("LastName", _TEXT), ("FirstName", _TEXT), ("Title", _TEXT),
    ("ReportsTo", _ID), ("HireDate", _TS), ("City", _TEXT), ("Country", _TEXT), ("Email", _TEXT),
)
MEDIATYPE = _struct(("MediaTypeId", _ID), ("Name", _TEXT))
GENRE = _struct(("GenreId", _ID), ("Name", _TEXT))
ARTIST = _struct(("ArtistId", _ID), ("Name", _TEXT))
ALBUM = _struct(("AlbumId", _ID), ("Title", _TEXT), ("ArtistId", _ID))
TRACK = _struct(
    ("TrackId", _ID), ("Name", _TEXT), ("AlbumId", _ID), ("MediaTypeId", _ID), ("GenreId", _ID),
    ("Composer", _TEXT), ("Milliseconds", _INT), ("Bytes", _INT), ("UnitPrice", MONEY),
)
PLAYLIST = _struct(("PlaylistId", _ID), ("Name", _TEXT))
PLAYLISTTRACK = _struct(("PlaylistId", _ID), ("TrackId", _ID))
PATRON = _struct(
    ("CustomerId", _ID), ("FirstName", _TEXT), ("LastName", _TEXT), ("Company", _TEXT),
    ("Address", _TEXT), ("City", _TEXT), ("State", _TEXT), ("Country", _TEXT),
    ("PostalCode", _TEXT), ("Phone", _TEXT), ("Fax", _TEXT), ("Email", _TEXT),
    ("SupportRepId", _ID),
)
INVOICE = _struct(
    ("InvoiceId", _ID), ("CustomerId", _ID), ("InvoiceDate", _TS), ("BillingAddress", _TEXT),
    ("BillingCity", _TEXT), ("BillingState", _TEXT), ("BillingCountry", _TEXT),
    ("BillingPostalCode", _TEXT), ("Total", MONEY),
)
INVOICELINE = _struct(
    ("InvoiceLineId", _ID), ("InvoiceId", _ID), ("TrackId", _ID), ("UnitPrice", MONEY),
    ("Quantity", _INT),
)
NEW_INVOICELINE = _struct(("InvoiceId", _ID), ("TrackId", _ID), ("UnitPrice", MONEY), ("Quantity", _INT))

#: The audit log the quality checks append to, one row per check per run.
LOGS = _struct(("id", _ID), ("Checktype", _TEXT), ("result", _ID), ("created_at", _TS))

#: When each invoice, with its lines, was loaded into the source tables.
INVOICE_LOAD = _struct(("InvoiceId", _ID), ("LoadedAt", _TS))

#: Every source table by the name it is stored under.
SOURCES: dict[str, StructType] = {
    "employee": EMPLOYEE,
    "mediatype": MEDIATYPE,
    "genre": GENRE,
    "artist": ARTIST,
    "album": ALBUM,
    "track": TRACK,
    "playlist": PLAYLIST,
    "playlisttrack": PLAYLISTTRACK,
    "patron": PATRON,
    "invoice": INVOICE,
    "invoiceline": INVOICELINE,
    "new_invoiceline": NEW_INVOICELINE,
}

#: The key of each source table; ``None`` where a table has no key of its own.
KEYS: dict[str, tuple[str, ...] | None] = {
    "employee": ("EmployeeId",),
    "mediatype": ("MediaTypeId",),
    "genre": ("GenreId",),
    "artist": ("ArtistId",),
    "album": ("AlbumId",),
    "track": ("TrackId",),
    "playlist": ("PlaylistId",),
    "playlisttrack": ("PlaylistId", "TrackId"),
    "patron": ("CustomerId",),
    "invoice": ("InvoiceId",),
    "invoiceline": ("InvoiceLineId",),
    "new_invoiceline": None,
}

#: Foreign keys: (table, column) -> (target table, target column).
REFERENCES: dict[tuple[str, str], tuple[str, str]] = {
    ("patron", "SupportRepId"): ("employee", "EmployeeId"),
    ("employee", "ReportsTo"): ("employee", "EmployeeId"),
    ("invoice", "CustomerId"): ("patron", "CustomerId"),
    ("invoiceline", "InvoiceId"): ("invoice", "InvoiceId"),
    ("invoiceline", "TrackId"): ("track", "TrackId"),
    ("new_invoiceline", "InvoiceId"): ("invoice", "InvoiceId"),
    ("new_invoiceline", "TrackId"): ("track", "TrackId"),
    ("track", "AlbumId"): ("album", "AlbumId"),
    ("track", "MediaTypeId"): ("mediatype", "MediaTypeId"),
    ("track", "GenreId"): ("genre", "GenreId"),
    ("album", "ArtistId"): ("artist", "ArtistId"),
    ("playlisttrack", "PlaylistId"): ("playlist", "PlaylistId"),
    ("playlisttrack", "TrackId"): ("track", "TrackId"),
}
