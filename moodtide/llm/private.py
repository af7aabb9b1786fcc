"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their
form. Deleting them is not always enough: a word that the corpus only ever
shows in texts with one of them tells a reader which one was there. How much a
term reveals of an entity is measured by their pointwise mutual information over
the different texts of the corpus, as a share of the information that the entity itself holds:
1 when the term occurs with that entity only, 0 when they are independent.
Terms above a threshold are replaced too, at every place in texts with the entity.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.corpus import stored, table

# Share of an entity's information above which a term gives it away.
DISCLOSURE = 0.8
# Probability of an accident above which a term and an entity are not linked.
# It spares the words of small corpora, where every word is rare.
ACCIDENT = 0.01
WORD = r"[\p{L}\p{N}]++"

LOCAL, DOMAIN, OCTET = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]", "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Spans that are worked on together, see ``blocks``.
BLOCK = 256
SPAN = "struct<start: int, end: int, value: string>"

# Each kind's pattern, a quick test that any text with a match passes, and what
# a match must fulfil. A match starts where its run of characters starts, which
# (?<!...) says outright to keep long runs from being tried again and again.
KINDS: dict[str, tuple[str, Callable[[Column], Column], Callable[[Column], Column]]] = {
    "email": (
        rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{DOMAIN}++(?:\.{DOMAIN}++)++",
        lambda text: text.contains("@"),
        lambda m: F.lit(True),
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda text: text.rlike(r"[0-9]\.[0-9]"),
        lambda m: m.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"),
    ),
    "card": (
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda text: text.rlike(r"(?:[0-9][\x20-]?){12}[0-9]"),
        lambda m: F.length(F.translate(m, " -", "")).between(13, 19) & F.call_function("luhn_check", F.translate(m, " -", "")),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda m: F.length(F.regexp_replace(m, "[^0-9]", "")).between(9, 15),
    ),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def blocks(array: Column) -> Column:
    """``array`` cut into arrays of ``BLOCK`` elements.

    A fold that adds to an array or text copies it at each step. Folding within
    blocks, and then over blocks, keeps texts with very many spans quick.
    """
    starts = lambda a: F.sequence(F.lit(1), F.greatest(F.size(a), F.lit(1)), F.lit(BLOCK))
    return let(array, lambda a: F.transform(starts(a), lambda i: F.slice(a, i, F.lit(BLOCK))))


def running(array: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of ``array``, all before it combined, starting from 0."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("before"))
    step = lambda acc, x: F.struct(combine(acc["at"], x).alias("at"), F.concat(acc["before"], F.array(acc["at"])).alias("before"))
    return F.aggregate(array, start, step, lambda acc: acc["before"])


def matches(text: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """All valid matches of ``pattern`` with their places in code points.

    The text is split at the matches too; the lengths of the pieces before a
    match and of the earlier matches give its start.
    """
    add = lambda a, b: a + b
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.zip_with(found, F.split(text, pattern, -1), lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("gap")))
    both = F.filter(both, lambda x: x["m"].isNotNull())  # the piece after the last match
    width = lambda x: x["gap"] + F.length(x["m"])
    parts = F.transform(blocks(both), lambda part: F.struct(
        part.alias("part"), F.aggregate(part, F.lit(0), lambda at, x: at + width(x)).alias("width")
    ))

    def spans(part: Column, before: Column) -> Column:
        def span(x: Column, inside: Column) -> Column:
            begin = before + inside + x["gap"]
            return F.struct(begin.alias("start"), (begin + F.length(x["m"])).alias("end"), x["m"].alias("value"))

        return F.zip_with(part["part"], running(F.transform(part["part"], width), add), span)

    every = let(parts, lambda ps: F.zip_with(ps, running(F.transform(ps, lambda p: p["width"]), add), spans))
    return F.filter(F.flatten(every), lambda span: valid(span["value"]))


def rewritten(text: Column, spans: Column, filler: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``filler(at, span)`` for each of its sorted ``spans``.

    ``at`` is where the spans before it end. Each block of spans works on its own
    part of the text.
    """
    parts = F.transform(blocks(spans), lambda part: F.struct(
        part.alias("part"), F.coalesce(F.array_max(F.transform(part, lambda s: s["end"])), F.lit(0)).alias("end")
    ))

    def write(part: Column, begin: Column) -> Column:
        piece = F.substring(text, begin + 1, F.greatest(part["end"] - begin, F.lit(0)))
        cut = F.struct(begin.alias("at"), F.lit("").alias("out"), piece.alias("piece"))

        def step(acc: Column, s: Column) -> Column:
            between = F.substring(acc["piece"], acc["at"] - begin + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
            return F.struct(
                F.greatest(acc["at"], s["end"]).alias("at"),
                F.concat(acc["out"], between, filler(acc["at"], s)).alias("out"),
                acc["piece"].alias("piece"),
            )

        return F.aggregate(part["part"], cut, step, lambda acc: acc["out"])

    def whole(ps: Column) -> Column:
        ends = F.transform(ps, lambda p: p["end"])
        written = F.zip_with(ps, running(ends, lambda a, b: F.greatest(a, b)), write)
        return F.concat(F.array_join(written, ""), F.substring(text, F.array_max(ends) + 1, F.length(text)))

    return let(parts, whole)


def find_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with an array column ``found.<kind>`` for each kind of entity."""
    text = F.coalesce(docs["text"], F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    kinds = [
        F.when(likely(text), matches(text, pattern, valid)).otherwise(none).alias(kind)
        for kind, (pattern, likely, valid) in KINDS.items()
    ]
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.struct(*kinds).alias("found"))


def all_spans() -> Column:
    """The entities of every kind in a row of ``find_entities``."""
    return F.concat(*[F.col(f"found.{kind}") for kind in KINDS])


def bare_text() -> Column:
    """The text with spaces for its entities, so that all other words keep their places."""
    text = F.col("doc.text")
    blank = lambda at, s: F.repeat(F.lit(" "), s["end"] - F.greatest(at, s["start"]))
    return F.when(F.size(all_spans()) > 0, rewritten(text, F.array_sort(all_spans()), blank)).otherwise(text)


def text_terms() -> Column:
    """The different words of a text outside its entities, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(bare_text(), F.lit(WORD), F.lit(0)), F.lower))


def revealing_terms(found: DataFrame) -> DataFrame:
    """For the ``key`` of each text, the ``words`` in it that give one of its entities away.

    Every count is one of different texts, so copies of a text weigh as much as
    one. Entities that occur in the same texts have the same counts with every
    term and are treated as one group.
    """
    found = found.filter("doc.text is not null").withColumn("key", F.xxhash64("doc.text"))
    texts = stored(found.groupBy("key").agg(F.count("*").alias("copies")), "private-texts")
    total = F.lit(float(max(texts.count(), 1)))
    copied = stored(texts.filter("copies > 1"), "private-copies")
    share = 1 / F.coalesce("copies", F.lit(1))
    words = found.join(copied, "key", "left").select(share.alias("share"), F.explode(text_terms()).alias("term"))
    of_term = words.groupBy("term").agg(F.round(F.sum("share")).alias("of_term"))

    values = F.array_distinct(F.transform(all_spans(), lambda s: s["value"]))
    held = found.filter(F.size(all_spans()) > 0).select("key", values.alias("entities"), text_terms().alias("terms"))
    held = stored(held.dropDuplicates(["key"]), "private-held")
    entities = held.select("key", F.explode("entities").alias("entity"))
    groups = entities.groupBy("entity").agg(F.count("*").alias("of_entity"), F.bit_xor("key").alias("group"))
    groups = entities.join(groups, "entity").select("key", "group", "of_entity").distinct()

    # A term that most often stands in texts without any entity reveals none:
    # the test below cannot hold even if all its texts with one had the same.
    terms = held.select("key", F.explode("terms").alias("term"))
    most = terms.groupBy("term").agg(F.count("*").alias("most")).join(of_term, "term")
    able = most.filter(F.col("of_term") <= 1.001 * F.pow("most", F.lit(DISCLOSURE)) * F.pow(total, F.lit(1 - DISCLOSURE)))
    linked = stored(terms.join(able.drop("most"), "term").join(groups, "key"), "private-linked")

    together = linked.groupBy("group", "of_entity", "term", "of_term").agg(F.count("*").alias("both"))
    expected = F.col("of_entity") * F.col("of_term") / total
    reveals = F.log(F.col("both") / expected)
    # Chernoff's bound on the probability of so many common texts by accident.
    accident = F.exp(F.col("both") - expected - F.col("both") * reveals)
    together = together.filter((reveals >= DISCLOSURE * F.log(total / F.col("of_entity")) - 1e-9) & (accident <= ACCIDENT))
    revealing = linked.join(together.select("group", "of_entity", "term"), ["group", "of_entity", "term"], "left_semi")
    return stored(revealing.groupBy("key").agg(F.collect_set("term").alias("words")), "private-revealing")


def find_private(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc`` with its entities as ``found.<kind>`` and
    every place of the terms that give them away as ``terms``. Null texts have neither."""
    found = find_entities(docs)
    keyed = found.withColumn("key", F.xxhash64("doc.text")).join(revealing_terms(found), "key", "left")
    places = matches(bare_text(), WORD, lambda m: F.array_contains("words", F.lower(m)))
    places = F.transform(places, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lower(s["value"]).alias("value")))
    none = F.array().cast(f"array<{SPAN}>")
    return keyed.select("doc", "found", F.when(F.col("words").isNotNull(), places).otherwise(none).alias("terms"))


def span_list(spans: list[tuple[str, Column]]) -> Column:
    """``kind:start:end``, joined by commas."""

    def written(kind: str) -> Callable[[Column], Column]:
        return lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])

    return F.concat_ws(",", F.concat(*[F.transform(column, written(kind)) for kind, column in spans]))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document.

    ``base_sha256`` covers the entities found by form, ``spans`` also the terms
    that reveal them. Null and empty texts have no spans.
    """
    found = find_private(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [(kind, F.col(f"found.{kind}")) for kind in KINDS]
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        *[F.size(column).cast("bigint").alias(f"n_{kind}") for kind, column in base],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list([*base, ("term", F.col("terms"))]).alias("spans"),
    )


def mask_private(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of its texts replaced by its kind, as in ``[EMAIL]``.

    Of overlapping spans the first gives the name. Null texts stay null.
    """
    found = find_private(docs)
    text = F.col("doc.text")
    columns = [(kind, F.col(f"found.{kind}")) for kind in KINDS] + [("term", F.col("terms"))]

    def tagged(kind: str) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("tag"))

    named = [F.transform(c, tagged(kind)) for kind, c in columns]

    tag = lambda at, s: F.when(s["start"] >= at, s["tag"]).otherwise("")
    masked = rewritten(text, F.array_sort(F.concat(*named)), tag)
    has_any = reduce(lambda a, b: a | b, [F.size(c) > 0 for _, c in columns])
    clean = F.when(text.isNotNull() & has_any, masked).otherwise(text)
    return found.select(*[clean.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
