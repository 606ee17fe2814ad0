"""Personal data in texts: known formats, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their format.  They are the seeds of a bootstrapped extraction: the words next
to them are patterns, and every other token that looks like an identifier is a
candidate wherever such a word stands beside it.  Patterns and instances form
a weighted graph.  Scores go back and forth: a pattern is as reliable as the
share of all its places in the corpus that instances fill, and a candidate as
likely as the patterns around it.  So common words prove nothing, whatever
stands beside them.  This goes on until no candidate is added.  Those that
reliable patterns support are reported as ``identifier``.

All work is DataFrame operations.  Positions are code points.  NULL and empty
texts hold nothing.  Repeated rows get equal results.  Without any seed there
is no reliable pattern, and no candidate is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import materialize

_NAME = "[A-Za-z0-9._%+-]"
# Possessive forms and the look-behinds keep the time linear in long runs of
# characters; ``\G`` is the end of the match before.
FORMATS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Tokens of letters and digits, with at least one digit.
CANDIDATE = r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+"
IDENTIFIER = "identifier"
KINDS = [*FORMATS, IDENTIFIER]
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"


def _luhn(digits: Column) -> Column:
    """True if the check digit of a string of digits is right."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int")
        doubled = F.when(k % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    """The checks beyond the format."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    return (F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", F.when(size.between(12, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", size.between(9, 15))
            .when(kind == IDENTIFIER, F.length(value) >= 6)
            .otherwise(True))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches in order, each with the length of the text since the match before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    around = F.split(text, pattern, -1)

    def row(value: Column, k: Column) -> Column:
        left, right = F.get(around, k), F.get(around, k + 1)
        return F.struct(
            F.lit(kind).alias("kind"), k.alias("nth"), F.length(left).alias("gap"), value.alias("value"),
            F.regexp_extract(F.right(left, F.lit(40)), r"(\S+)\s*$", 1).alias("left"),
            F.regexp_extract(F.left(right, F.lit(40)), r"^\s*(\S+)", 1).alias("right"))

    return F.transform(found, row)


def find_spans(docs: DataFrame) -> DataFrame:
    """``row, kind, start, end, value, left, right, copies`` of all matches of ``docs`` (``row, text``).

    Equal rows count as one with so many ``copies``.
    """
    text = F.col("text")
    matches = F.concat(*(_matches(text, kind, p) for kind, p in [*FORMATS.items(), (IDENTIFIER, CANDIDATE)]))
    found = (docs.where(text.contains("@") | text.rlike("[0-9]"))
             .select("row", F.explode(matches).alias("m")).select("row", "m.*")
             .groupBy("row", "kind", "nth").agg(
                 *(F.first(c).alias(c) for c in ("gap", "value", "left", "right")), F.count(F.lit(1)).alias("copies")))
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far).cast("int")
    return (found.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
            .where(is_valid(F.col("kind"), F.col("value")))
            .select("row", "kind", "start", "end", "value", "left", "right", "copies"))


def _apart_from_known(spans: DataFrame) -> DataFrame:
    """Drop candidates that overlap a span of a known format."""
    known = F.col("kind") != IDENTIFIER
    by_start = Window.partitionBy("row").orderBy("start")
    ended = F.max(F.when(known, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    begins = F.min(F.when(known, F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    return (spans.withColumn("ended", ended).withColumn("begins", begins)
            .where(known | ((F.coalesce("ended", F.lit(0)) <= F.col("start"))
                            & (F.coalesce("begins", F.col("end")) >= F.col("end"))))
            .drop("ended", "begins"))


def context_graph(spans: DataFrame, docs: DataFrame, reliable: float) -> DataFrame:
    """``side, word, value, seed, n, places, others, seen`` for patterns that can become reliable.

    A pattern is a word before or after a span.  It has ``places`` in the
    corpus, ``others`` of them beside no candidate.  ``seen`` counts the places
    of the value.  Words that stand beside other things too often are dropped:
    no instance can make them reliable.
    """
    sides = F.array(F.struct(F.lit("before").alias("side"), F.lower("left").alias("word")),
                    F.struct(F.lit("after").alias("side"), F.lower("right").alias("word")))
    beside = (spans.withColumn("seed", F.col("kind") != IDENTIFIER)
              .groupBy("value", "left", "right").agg(F.max("seed").alias("seed"), F.sum("copies").alias("n"))
              .select("value", "seed", "n", F.explode(sides).alias("p")).select("value", "seed", "n", "p.*")
              .where((F.col("word") != "") & ~F.col("word").rlike("[0-9]"))
              .groupBy("side", "word", "value").agg(F.max("seed").alias("seed"), F.sum("n").alias("n")))
    words = (docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("places")))
    able = (beside.groupBy("side", "word").agg(F.sum("n").alias("filled"))
            .join(words, "word").withColumn("others", F.greatest(F.col("places") - F.col("filled"), F.lit(0)))
            .where(F.col("filled") >= reliable * (F.col("filled") + F.col("others"))))
    seen = (spans.where(F.col("kind") == IDENTIFIER).groupBy("value").agg(F.sum("copies").alias("seen")))
    return beside.join(able.drop("filled"), ["side", "word"]).join(seen, "value", "left")


def discovered_values(spans: DataFrame, docs: DataFrame, reliable: float = 0.5,
                      support: float = 0.25, min_instances: int = 3, doubt: float = 0.1) -> DataFrame:
    """The ``value`` of candidates that reliable context patterns support.

    Each round scores patterns by their instances, then candidates by their
    patterns.  A pattern is reliable if instances fill the share ``reliable`` of
    its places, with ``min_instances`` different ones.  A candidate becomes an
    instance if such patterns stand at the share ``support`` of its own places,
    before or after it; until then it counts against a pattern with the weight
    ``doubt``, where any other word counts in full.  Trust can only grow, so the
    rounds end when none adds a candidate.
    """
    edges = materialize(context_graph(spans, docs, reliable))
    seeds = edges.where("seed").select("value").distinct()
    found, known, before = edges.where(~F.col("seed")).select("value").limit(0), 0, -1
    while known > before:
        instances = seeds.unionByName(found).withColumn("sure", F.lit(True))
        filled = F.sum(F.when(F.col("sure"), F.col("n")).otherwise(0))
        against = F.sum(F.when(F.col("sure").isNull(), F.col("n") * doubt).otherwise(0.0)) + F.max("others")
        patterns = (edges.join(instances, "value", "left").groupBy("side", "word")
                    .agg((filled / (filled + against)).alias("trust"), F.count("sure").alias("instances"))
                    .where((F.col("instances") >= min_instances) & (F.col("trust") >= reliable)))
        likely = F.sum(F.col("n") * F.col("trust")) / F.max("seen")
        found = materialize(
            edges.where(~F.col("seed")).join(patterns, ["side", "word"]).groupBy("value", "side")
            .agg(likely.alias("score")).where(F.col("score") >= support).select("value").distinct())
        before, known = known, found.count()
    return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, kind, start, end``: spans of personal data, once for equal documents.

    ``row`` is ``document_key`` of id and text.
    """
    texts = docs.select(document_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    spans = materialize(_apart_from_known(find_spans(texts)))
    unseen = discovered_values(spans, texts)
    return (spans.where(F.col("kind") != IDENTIFIER)
            .unionByName(spans.where(F.col("kind") == IDENTIFIER).join(unseen, "value", "left_semi"))
            .select("row", "kind", "start", "end"))


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    return F.xxhash64(id_col, text_col)


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with each span replaced by its kind in angle brackets.

    Overlapping spans become one, named after the first.
    """
    spans = find_personal_data(docs, id_col, text_col)
    order = Window.partitionBy("row").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    begun = (spans.withColumn("covered", F.coalesce(F.max("end").over(order), F.lit(0)))
             .withColumn("opens", F.col("start") >= F.col("covered")))
    # the text kept before each opening span runs from what is covered so far up to its start
    cuts = begun.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("opens"), F.struct("start", "covered", "kind")))).alias("cuts"),
        F.max("end").alias("last"))
    key, text, last = "personal_data_key", F.col(text_col), F.col("personal_data_last")
    masked = F.concat(
        F.array_join(F.transform("personal_data_cuts", lambda c: F.concat(
            F.substring(text, c["covered"] + 1, c["start"] - c["covered"]),
            F.lit("<"), c["kind"], F.lit(">"))), ""),
        F.substring(text, last + 1, F.length(text)))
    found = cuts.select(F.col("row").alias(key), F.col("cuts").alias("personal_data_cuts"),
                        F.col("last").alias("personal_data_last"))
    columns = docs.columns
    return (docs.withColumn(key, document_key(id_col, text_col)).join(found, key, "left")
            .withColumn(text_col, F.when(last.isNull(), text).otherwise(masked)).select(columns))
