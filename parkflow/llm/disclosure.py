"""Personal data in documents, and the words that give it away.

Patterns find addresses and numbers of four kinds. Cutting these out is not enough where a word that
stands elsewhere still tells whom the text is about. So the corpus itself is asked how much a word reveals:
taking every word position as one case, the pointwise mutual information of "the word is t" and "the
position is near entity c" is compared with the information that c itself carries. A word that gives away
most of it is masked wherever it occurs: generalised to its form if that form no longer tells, else removed.

Everything runs in Spark's own expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.common import keep, read_table

#: Possessive repeats and the look-behind keep long runs without a match linear; they match the same text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
NOT_WORD = r"[^\p{L}\p{N}]+"
#: Characters on either side of an entity that count as near it.
NEAR = 400
#: Share of an entity's information that a word may give away.
DISCLOSURE = 0.9
#: A word needs this many different neighbourhoods near an entity; fewer, or one that makes up most, are copies of a passage.
NEIGHBOURHOODS = 3

_IP_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.rlike(value, F.lit(rf"^{_IP_BYTE}(?:\.{_IP_BYTE}){{3}}$")),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _placed(hits: Column, gaps: Column) -> Column:
    """Start, end, value and the text on both sides of each hit, from the texts between hits; offsets count code points."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>").alias("out"))

    def step(done: Column, i: Column) -> Column:
        begin = done["at"] + F.length(gaps[i])
        end = begin + F.length(hits[i])
        return F.struct(end.alias("at"), F.array_append(done["out"], F.struct(
            begin.alias("start"), end.alias("end"), hits[i].alias("value"),
            F.substring(gaps[i], -NEAR, NEAR).alias("before"), F.substring(gaps[i + 1], 1, NEAR).alias("after"))).alias("out"))

    return F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), start, step, lambda done: done["out"])


def _found(kind: str) -> Column:
    """The valid entities of a kind, from the columns that `find_entities` makes."""
    hits, gaps = F.col(f"{kind}_hits"), F.col(f"{kind}_gaps")
    valid = F.filter(_placed(hits, gaps), lambda x: _valid(kind, x["value"]))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string,kind:string>>")
    return F.when(F.size(hits) > 0, F.transform(valid, lambda x: x.withField("kind", F.lit(kind)))).otherwise(none)


def find_entities(texts: DataFrame) -> DataFrame:
    """`texts` with `entities` in place of its column text: kind, start, end, value, and the text before and after each."""
    hits = texts.withColumns({f"{k}_hits": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in PATTERNS.items()})
    gaps = hits.withColumns({f"{k}_gaps": F.when(F.size(f"{k}_hits") > 0, F.split("text", p, -1)) for k, p in PATTERNS.items()})
    return gaps.select(*(c for c in texts.columns if c != "text"), F.concat(*map(_found, PATTERNS)).alias("entities"))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, NOT_WORD), lambda w: F.rlike(w, F.lit(r"\p{L}")))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word with a letter in it occurs: term, n."""
    return texts.select(F.explode(F.split("text", NOT_WORD)).alias("term")).groupBy("term").agg(F.count("*").alias("n")).filter(F.rlike("term", F.lit(r"\p{L}")))


def revealing_terms(entities: DataFrame, counts: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Words that give away at least `disclosure` of the information of an entity near which they stand.

    Takes the `entities` column of `find_entities` and `word_counts`. Returns term and general: the term with
    # for each digit if that form gives away less than `disclosure`, else empty text.
    """
    cut = lambda side, edge: F.when(F.length(side) == NEAR, F.regexp_replace(side, edge, "")).otherwise(side)
    sides = F.array(cut(F.col("e.before"), r"^[\p{L}\p{N}]+"), cut(F.col("e.after"), r"[\p{L}\p{N}]+$"))
    near = entities.select(F.explode("entities").alias("e")).select("e.value", F.explode(sides).alias("side")).select("value", _words(F.col("side")).alias("w"))
    words = near.select("value", F.explode(F.transform("w", lambda x, i: F.struct(
        x.alias("term"), F.get("w", i - 1).alias("left"), F.get("w", i + 1).alias("right")))).alias("x"))
    places = words.groupBy("value", "x.term", "x.left", "x.right").agg(F.count("*").alias("n"))
    pairs = keep(places.groupBy("value", "term").agg(F.sum("n").alias("near"), F.count("*").alias("places"), F.max("n").alias("most")), "entity_terms")
    sizes = pairs.groupBy("value").agg(F.sum("near").alias("size"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    form = lambda term: F.regexp_replace(term, r"\p{N}", "#")
    reveals = lambda near, n: F.log2(F.least(near / n, F.lit(1.0)) * total / F.col("size")) >= disclosure * F.log2(total / F.col("size"))
    seen = pairs.filter((F.col("places") >= NEIGHBOURHOODS) & (2 * F.col("most") <= F.col("near")))
    found = seen.join(sizes, "value").join(counts, "term").filter(reveals(F.col("near"), F.col("n"))).withColumn("form", form("term"))
    forms = pairs.groupBy("value", form("term").alias("form")).agg(F.sum("near").alias("form_near"))
    totals = counts.filter(F.rlike("term", F.lit(r"\p{N}"))).groupBy(form("term").alias("form")).agg(F.sum("n").alias("form_n"))
    told = found.join(forms, ["value", "form"]).join(totals, "form", "left")
    safe = F.coalesce(~reveals(F.col("form_near"), F.col("form_n")), F.lit(False))
    return told.groupBy("term").agg(F.min(F.when(safe, F.col("form")).otherwise("")).alias("general"))


def find_private(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Every span of `docs` (doc_id, text) that holds or gives away personal data.

    Returns per document doc_id, text_hash, spans (kind, start, end in code points, and the text to put there,
    sorted by start, then kind) and terms (the revealing words it holds). Kinds are email, ip, card, phone and
    term. Null text counts as empty, and other columns of `docs` are not read. Documents with equal id and text
    get equal rows. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    found = keep(find_entities(texts), "entities")
    counts = keep(word_counts(texts), "word_counts")
    terms = keep(revealing_terms(found, counts, disclosure), "revealing_terms")
    held = texts.select("doc_id", "text_hash", F.explode(F.array_distinct(F.split("text", NOT_WORD))).alias("term")).join(terms, "term")
    held = keep(held.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("term", "general")).alias("terms")), "revealed_documents")
    by_id = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])
    marked = texts.join(held, by_id(texts, held)).select(held["doc_id"], held["text_hash"], "text", "terms").dropDuplicates(["doc_id", "text_hash"])
    pattern = term_pattern(F.col("terms"))
    marked = marked.select("doc_id", "text_hash", "terms", F.regexp_extract_all("text", pattern, F.lit(0)).alias("hits"), F.split("text", pattern, -1).alias("gaps"))
    marked = keep(marked.select("doc_id", "text_hash", "terms", _placed(F.col("hits"), F.col("gaps")).alias("places")), "revealed_places")

    order = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    span = lambda kind, x, put: F.struct(x["start"].alias("start"), order[kind].alias("rank"), x["end"].alias("end"), kind.alias("kind"), put.alias("put"))
    own = F.transform("entities", lambda x: span(x["kind"], x, F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))))
    given = F.transform("places", lambda x: span(F.lit("term"), x, F.map_from_entries("terms")[x["value"]]))
    both = F.array_sort(F.concat(own, F.coalesce(given, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,put:string>>"))))
    joined = found.join(marked, by_id(found, marked), "left")
    return joined.select(found["doc_id"], found["text_hash"], both.alias("spans"), "terms")


def term_pattern(terms: Column) -> Column:
    """A pattern for whole words of `terms`; they hold letters and digits alone, so nothing needs escaping."""
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(F.transform(terms, lambda x: x["term"]), "|"), F.lit(r")(?![\p{L}\p{N}])"))


def sanitise(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """`docs` with every span of `find_private` replaced in its text: entities by their kind, revealing words by their general form or nothing.

    Of overlapping spans the one that starts first is replaced, together with what the others add to it. Other columns and texts without spans stay as they are.
    """
    found = find_private(docs, disclosure).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"]).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"]), "left")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done: Column, x: Column) -> Column:
        new = F.array(F.substring(docs["text"], done["at"] + 1, x["start"] - done["at"]), x["put"])
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= done["at"], F.concat(done["out"], new)).otherwise(done["out"]).alias("out"))

    rest = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(docs["text"], done["at"] + 1, F.length(docs["text"])))
    text = F.when(F.col("_spans").isNull(), docs["text"]).otherwise(F.aggregate("_spans", start, step, rest))
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def private_spans(docs: DataFrame) -> DataFrame:
    """Per document the number of entities of each kind, a digest of their places, and all spans as text."""
    found = find_private(docs)
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda x: x["kind"] != "term")
    return found.select("doc_id", *(number(k) for k in PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def run_private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole documents table."""
    return private_spans(read_table(spark, folder, "documents"))
