"""Quality rules learned from labelled documents, as a list of readable conditions.

Sequential covering: a rule starts empty and grows by the threshold that best separates bad
documents from good ones among those it still covers. It is then cut back on documents it did not
grow on. What a finished rule covers is set aside before the next one starts. The rules become one
ordered ``CASE WHEN``, which Spark evaluates without leaving the JVM.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import materialise

_SPACE = r"[\x20\x09-\x0D]+"
#: Words in a window that counts as repeated when it occurs again.
WINDOW = 3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]
#: What rules may test. Each is a share or a mean, so that it means the same for short and long texts.
MEASURES = {
    "chars_per_word": "word_chars / nullif(n_words, 0)",
    "symbols_per_word": "n_symbols / nullif(n_words, 0)",
    "capital_share": "n_capitals / nullif(word_chars, 0)",
    "duplicate_line_share": "n_dup_lines / nullif(n_lines, 0)",
    "repeated_word_share": "n_repeat_words / nullif(n_words, 0)",
    "words_per_line": "n_words / nullif(n_lines, 0)",
}


def statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of its ``text``'s words, characters, symbols and repetitions.

    ``n_lines`` counts lines with a word, ``n_dup_lines`` those that equal an earlier one, and
    ``n_repeat_words`` words in a window of three that occurs more than once, every occurrence
    included. All counts of a null text are 0. Columns named like an added one are replaced; all
    others pass through.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.drop(*COUNTS).withColumns({
        "__words": F.array_remove(F.split(text, _SPACE), ""),
        "__lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    })
    windows = F.transform("__words", lambda word, i: F.xxhash64(word, F.get("__words", i + 1), F.get("__words", i + 2)))
    rows = rows.withColumns({
        "n_words": F.size("__words"),
        "word_chars": F.length(F.array_join("__words", "")),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "__windows": F.slice(windows, 1, F.greatest(F.size("__words") - (WINDOW - 1), F.lit(0))),
    }).drop("__words", "__lines")

    # Sorting brings equal windows together. Most short texts have none and need no sorting.
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    pairs = F.sort_array(F.transform("__windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    rows = rows.withColumn("__pairs", F.when(repeats, pairs)).drop("__windows")

    def repeated(pair: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("__pairs", i - 1)["window"] == pair["window"])
        return F.coalesce(before, F.lit(False)) | F.coalesce(F.get("__pairs", i + 1)["window"] == pair["window"], F.lit(False))

    places = F.sort_array(F.transform(F.filter("__pairs", repeated), lambda pair: pair["at"]))
    rows = rows.withColumn("__places", places).drop("__pairs")
    # Neighbouring windows share words, so each adds only those before the next one's start.
    own = F.transform("__places", lambda at, i: F.least(F.coalesce(F.get("__places", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.coalesce(F.aggregate(own, F.lit(0), lambda total, n: total + n), F.lit(0))
    rows = rows.withColumn("n_repeat_words", total).drop("__places")
    return rows.withColumns({name: F.col(name).cast("bigint") for name in COUNTS})


@dataclass(frozen=True)
class Condition:
    """A measure above a threshold, or at most as high."""

    measure: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return F.coalesce(value > self.threshold if self.above else value <= self.threshold, F.lit(False))

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    """Whether all conditions of a rule hold."""
    return functools.reduce(Column.__and__, [condition.holds() for condition in rule], F.lit(True))


def reason(rules: list[Rule]) -> Column:
    """The first rule that covers a row, as text; null if none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(covers(rule), F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def _best(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition that tells bad rows from good ones best, by information gained per bad row
    covered; None if nothing is gained. ``slots`` tells how many thresholds each measure exceeds."""
    names = list(cuts)
    found = {name: [(0, 0)] * (len(cuts[name]) + 1) for name in names}
    counted = rows.select("bad", F.posexplode("slots").alias("name", "slot")).where("slot is not null").groupBy("name", "slot")
    for row in counted.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect():
        found[names[row.name]][row.slot] = (row.bad, row.good)

    best, most = None, 1e-9
    for name, slots in found.items():
        all_bad, all_good = (sum(side) for side in zip(*slots))
        if not all_bad or not all_good:
            continue
        bad = good = 0
        for cut, (more_bad, more_good) in zip(cuts[name], slots):
            bad, good = bad + more_bad, good + more_good
            for above, b, g in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                gain = b * (math.log2(b / (b + g)) - math.log2(all_bad / (all_bad + all_good))) if b else 0.0
                if gain > most:
                    best, most = Condition(name, above, cut), gain
    return best


def _grown(rule: Rule, more: Condition) -> Rule:
    """``rule`` with one more condition, which replaces a weaker one on the same measure."""
    return (*[old for old in rule if (old.measure, old.above) != (more.measure, more.above)], more)


def learn(
    labelled: DataFrame, max_rules: int = 6, max_conditions: int = 3, least_precision: float = 0.9, least_rows: int = 5, cuts: int = 64
) -> list[Rule]:
    """Rules for bad documents, in the order in which they were found.

    ``labelled`` has the counts of :func:`statistics` and a boolean ``bad``; rows where it is null are
    ignored. A third of the rows, chosen by their counts, is kept apart to cut rules back. A rule is
    only accepted if at least ``least_rows`` of these are covered and the share ``least_precision`` of
    them is bad; the first one that is not ends the list. Only counts per threshold reach the driver.
    """
    apart = F.pmod(F.xxhash64(*COUNTS), F.lit(3)) == 0
    rows = materialise(labelled.where("bad is not null").select("bad", *COUNTS, apart.alias("apart")), "labelled")
    marks = [i / cuts for i in range(cuts + 1)]
    found = rows.agg(*[F.percentile_approx(F.expr(by), marks).alias(name) for name, by in MEASURES.items()]).first()
    values = {name: sorted(set(found[name] or [])) for name in MEASURES}
    # Half-way between values that occur, so that a new document just beside them is judged alike.
    thresholds = {name: [(a + b) / 2 for a, b in zip(seen, seen[1:])] for name, seen in values.items()}
    exceeded = [
        f"if({by} is null, null, size(filter(cast(array({', '.join(f'{cut!r}D' for cut in thresholds[name])}) as array<double>), cut -> cut < {by})))"
        for name, by in MEASURES.items()
    ]
    rows = materialise(rows.withColumn("slots", F.array(*map(F.expr, exceeded))), "slots")
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(reason(rules).isNull())
        tries: list[Rule] = []
        while len(tries) < max_conditions:
            rule = tries[-1] if tries else ()
            more = _best(left.where(~F.col("apart") & covers(rule)), thresholds)
            if more is None:
                break
            tries.append(_grown(rule, more))
        if not tries:
            break
        # The rule is cut back to the shortest of its states that is as precise on the rows kept apart.
        seen = left.where("apart").agg(*[F.count_if(covers(t) & x) for t in tries for x in (F.col("bad"), ~F.col("bad"))]).first()
        judged = [(b / (b + g), -n) for n, (b, g) in enumerate(zip(seen[::2], seen[1::2])) if b + g >= least_rows]
        precision, n = max(judged, default=(0.0, 0))
        if precision < least_precision:
            break
        rules.append(tries[-n])
    return rules
