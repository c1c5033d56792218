"""Personal data in texts, and the terms that give protected entities away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.storage import stored

#: Kinds of personal data in the order of a document's spans, and how each is written. A match starts where
#: the last one ended or where no earlier character could belong to it, and never gives characters back, so
#: the time to search a text grows with its length only.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a kind to be searched for.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
#: Documents of different wording that must link a term to an entity.
LEAST_CONTEXTS = 3
#: Share of an entity's information that a term may reveal.
DISCLOSURE = 0.9

SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(F.element_at(doubled, digit + 1))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match is what it looks like."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(0)) <= 255
        )
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & _passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """All matches in ``text`` with their places in code points, end exclusive."""
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    steps = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("before"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["before"])
        end = begin + F.length(step["found"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), step["found"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(steps, start, add, lambda state: state["spans"])


def _spans_of(text: Column, kind: str) -> Column:
    spans = F.filter(_matches(text, F.lit(PATTERNS[kind]), kind), lambda span: _holds(kind, span["value"]))
    worth = text.contains(HINTS[kind]) if kind in HINTS else text.rlike(r"[0-9](?:[ -]?[0-9]){12}")
    return F.when(worth, spans).otherwise(F.array().cast(SPAN))


def _base_spans(text: Column) -> Column:
    return F.concat(*[_spans_of(text, kind) for kind in PATTERNS])


def _entity(span: Column) -> Column:
    return F.when(span["kind"] == "email", F.lower(span["value"])).otherwise(
        F.concat(span["kind"], F.lit(":"), F.regexp_replace(span["value"], "[^0-9.]", ""))
    )


def _terms(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 1))


def _disclosing_terms(texts: DataFrame) -> DataFrame:
    """Terms that reveal an entity named in ``text``: column ``term``.

    The information a term gives about an entity is their pointwise mutual
    information over whole documents; the entity's own is the logarithm of how
    rare it is. Copies count once as evidence, and near-copies mostly do: they
    are told by the smallest hash of their words.
    """
    entities = F.array_distinct(F.transform(_base_spans(F.col("text")), _entity))
    named = stored(
        texts.select("digest", "text", entities.alias("entities"))
        .where(F.size("entities") > 0)
        .select("digest", "entities", _terms(F.col("text")).alias("terms"))
        .groupBy("digest")
        .agg(F.first("entities").alias("entities"), F.first("terms").alias("terms"), F.count("*").alias("n"))
        .withColumn("wording", F.array_min(F.transform("terms", lambda term: F.xxhash64(term)))),
        "named",
    )
    mentions = (
        named.select("n", "wording", F.explode("entities").alias("entity"))
        .groupBy("entity", "wording")
        .agg(F.sum("n").alias("n"))
        .groupBy("entity")
        .agg(F.sum("n").alias("mentions"), F.count("*").alias("wordings"))
        .where(F.col("wordings") >= LEAST_CONTEXTS)
        .drop("wordings")
    )
    pairs = (
        named.select("n", "wording", "terms", F.explode("entities").alias("entity"))
        .join(stored(mentions, "mentions"), "entity")
        .select("entity", "mentions", "wording", "n", F.explode("terms").alias("term"))
        .groupBy("entity", "mentions", "term", "wording")
        .agg(F.count("*").alias("texts"), F.sum("n").alias("n"))
        .groupBy("entity", "mentions", "term")
        .agg(F.count("*").alias("wordings"), F.sum("texts").alias("texts"), F.sum("n").alias("together"))
        .where((F.col("wordings") >= LEAST_CONTEXTS) & (F.col("wordings") * 2 >= F.col("texts")))
    )
    frequency = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    rarity = F.log(F.lit(float(max(texts.count(), 1))) / F.col("mentions"))
    given = F.log(F.col("together") / F.col("documents"))
    return (
        stored(pairs, "pairs")
        .join(stored(frequency, "frequency"), "term")
        .where((rarity > 0) & (rarity + given >= DISCLOSURE * rarity))
        .select("term")
        .distinct()
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``spans``, the personal data of each text and the terms that reveal it.

    ``documents`` needs ``doc_id`` and ``text``; other columns are carried along,
    and an input column ``spans`` is replaced. A span has ``kind``, ``start`` and
    ``end`` (code points, end exclusive) and ``value``. E-mail and IP addresses,
    payment card and phone numbers are found by pattern and checked. A
    ``term`` is a word that, over the whole corpus, gives away an entity: it stands
    in several different documents that name the entity and hardly anywhere else.
    It is marked in every document, whether that names the entity or not. Spans are
    ordered by kind, as listed here, then start.

    Null and empty texts have no spans. Nothing but digests and terms of documents
    with such terms is moved to meet the texts.
    """
    documents = documents.drop("spans")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select(text.alias("text"), F.xxhash64(text).alias("digest"))
    disclosing = stored(_disclosing_terms(texts), "disclosing")
    in_text = stored(
        texts.select("digest", F.explode(_terms(F.col("text"))).alias("term"))
        .join(disclosing, "term")
        .groupBy("digest")
        .agg(F.array_sort(F.collect_set("term")).alias("terms")),
        "terms",
    )
    word = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    terms = F.when(F.col("terms").isNotNull(), _matches(F.col("text"), word, "term")).otherwise(F.array().cast(SPAN))
    clear = F.filter(
        "found", lambda t: ~F.exists("base", lambda b: (t["start"] < b["end"]) & (t["end"] > b["start"]))
    )
    return (
        documents.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(text).alias("digest"))
        .join(in_text, "digest", "left")
        .select("row", _base_spans(F.col("text")).alias("base"), terms.alias("found"))
        .select("row", F.concat("base", clear).alias("spans"))
        .select("row.*", "spans")
    )


def redact(documents: DataFrame) -> DataFrame:
    """Replace the ``spans`` of each text by their kind in brackets, and drop the column.

    Spans that overlap are replaced together, by the kind of the first. A text
    without spans, null included, stays as it is.
    """
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int"))
        replaced = F.concat(state["parts"], F.array(kept, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], replaced).otherwise(state["parts"]).alias("parts"),
        )

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring("text", state["at"].cast("int") + 1, F.length("text")))

    cleaned = F.when(F.size("spans") > 0, F.aggregate(ordered, begin, add, finish)).otherwise(F.col("text"))
    return documents.withColumn("text", cleaned).drop("spans")
