"""Personal data: patterns, and terms that give a protected entity away.

E-mail and IP addresses, payment cards and phone numbers are found by pattern
and check.  Each value found is a protected entity.  A term that shares several
different texts with an entity, and seldom stands in others, reveals that
entity even where the value itself is masked or missing.  How much a term
reveals is its pointwise mutual information with the entity over the entity's
own information: 0 for an unrelated term, 1 for one that gives it away.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamwright.llm.groups import store
from streamwright.llm.text import let
from streamwright.session import new_work_dir

# Possessive and anchored, so that long runs of fitting characters are read once;
# they match what the plain patterns match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

PUNCTUATION = ".,;:!?()[]{}\"'|*#%&$<>/\\=+\t\n\x0b\f\r\u00a0\u00ab\u00bb\u2013\u2014\u2018\u2019\u201a\u201c\u201d\u201e\u2026"
HASH_BITS = 1 << 24
SPAN = "struct<kind:string,start:int,end:int>"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _is_ip(hit: Column) -> Column:
    value = lambda part: F.ltrim(part, F.lit("0"))
    small = lambda part: F.when(F.length(value(part)) == 3, value(part) <= "255").otherwise(F.length(value(part)) < 3)
    return F.forall(F.split(hit, r"\."), small)


def _is_card(hit: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""

    def sum_fits(digits: Column) -> Column:
        twice = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        value = lambda i: F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0),
                           lambda acc, i: acc + F.when(i % 2 == 1, twice(value(i))).otherwise(value(i))) % 10 == 0

    return let(_digits(hit), lambda d: F.when(F.length(d).between(13, 19), sum_fits(d)).otherwise(F.lit(False)))


def _is_phone(hit: Column) -> Column:
    return F.length(_digits(hit)).between(9, 15)


def matches(text: Column, kind: str, pattern: str, fits: Column | None) -> Column:
    """Places of ``pattern`` in ``text``, in code points: the lengths between and of the matches add up to them."""
    between = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(acc: Column, step: Column) -> Column:
        start = acc["at"] + F.length(step["0"])
        end = start + F.length(step["1"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(fits(step["1"]), F.concat(acc["found"], F.array(span)))
                        .otherwise(acc["found"]).alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    pairs = F.arrays_zip(F.slice(between, 1, F.size(between) - 1).alias("0"), hits.alias("1"))
    return F.aggregate(pairs, empty, add, lambda acc: acc["found"])


def base_spans(text: Column) -> Column:
    """All pattern matches, by kind and then by start; texts without the telling characters are skipped."""
    none = F.array().cast(f"array<{SPAN}>")
    return F.concat(
        F.when(text.contains("@"), matches(text, "email", EMAIL, lambda _: F.lit(True))).otherwise(none),
        F.when(text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), matches(text, "ip", IP, _is_ip)).otherwise(none),
        F.when(text.rlike(r"[0-9](?:[ -]?[0-9]){12}"), matches(text, "card", CARD, _is_card)).otherwise(none),
        F.when(text.contains("+"), matches(text, "phone", PHONE, _is_phone)).otherwise(none))


def _cut(characters: Column, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(characters, start + 1, F.greatest(end - start, F.lit(0))), "")


def _rewritten(text: Column, spans: Column, label: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``label(at, span)`` in place of each span; ``at`` is where the spans before it end."""

    def rebuilt(chars: Column, ordered: Column) -> Column:
        def add(acc: Column, s: Column) -> Column:
            return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                            F.concat(acc["parts"], F.array(_cut(chars, acc["at"], s["start"]), label(acc["at"], s))).alias("parts"))
        zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(ordered, zero, add, lambda acc: F.concat(F.array_join(acc["parts"], ""), _cut(chars, acc["at"], F.size(chars))))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, let(F.split(text, "", -1), lambda chars: let(by_start, lambda s: rebuilt(chars, s)))).otherwise(text)


def _spaced(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of punctuation and of the pattern matches ``spans``; all places stay."""
    blank = lambda at, s: F.repeat(F.lit(" "), F.greatest(s["end"] - F.greatest(at, s["start"]), F.lit(0)))
    return F.translate(_rewritten(text, spans, blank), PUNCTUATION, " " * len(PUNCTUATION))


def _terms(text: Column, spans: Column) -> Column:
    """What stands between the spaces of ``text``, in lower case, each once."""
    return F.array_distinct(F.split(F.lower(_spaced(text, spans)), " ", -1))


def _entities(text: Column, spans: Column) -> Column:
    value = lambda s: F.lower(F.substring(text, s["start"] + 1, s["end"] - s["start"]))
    return F.array_distinct(F.transform(spans, lambda s: F.concat(s["kind"], F.lit(":"), value(s))))


def _places(text: Column, base: Column, removed: Column, generalised: Column) -> Column:
    """Every occurrence in ``text`` of the terms of both lists, by kind and then by start."""

    def add(acc: Column, word: Column) -> Column:
        end = acc["at"] + F.length(word)
        listed = lambda terms: F.array_contains(terms, F.lower(word))
        grown = lambda kind: F.concat(acc["found"], F.array(F.struct(F.lit(kind).alias("kind"), acc["at"].alias("start"), end.alias("end"))))
        return F.struct((end + 1).alias("at"), F.when(listed(removed), grown("removed")).when(listed(generalised), grown("generalised"))
                        .otherwise(acc["found"]).alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.sort_array(F.aggregate(F.split(_spaced(text, base), " ", -1), empty, add, lambda acc: acc["found"]))


def bits_of(rows: DataFrame, key: str) -> DataFrame:
    """The hashes of ``key`` as a set of :data:`HASH_BITS` bits, 64 in a row: the same size for any table."""
    bit = F.pmod(F.xxhash64(key), F.lit(HASH_BITS))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    return rows.select(F.floor(bit / 64).alias("block"), one.alias("bit")).groupBy("block").agg(F.bit_or("bit").alias("bits"))


def maybe_in(rows: DataFrame, key: str, bits: DataFrame) -> DataFrame:
    """``rows`` with ``maybe``: false only if ``key`` is certainly not among the keys behind ``bits``."""
    bit = F.pmod(F.xxhash64(key), F.lit(HASH_BITS))
    joined = rows.join(F.broadcast(bits), F.floor(bit / 64) == F.col("block"), "left")
    return joined.select(*rows.columns, F.coalesce(F.getbit("bits", (bit % 64).cast("int")) == 1, F.lit(False)).alias("maybe"))


def different_texts(rows: DataFrame, folder: str) -> DataFrame:
    """Each different text of ``rows`` (``digest``, ``text``) once.

    Only texts whose digest may stand in several rows are shuffled.
    """
    digests = store(rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")), f"{folder}/digests")
    told = maybe_in(rows, "digest", store(bits_of(digests.where("n > 1"), "digest"), f"{folder}/repeated"))
    return told.where("not maybe").select("digest", "text").union(told.where("maybe").select("digest", "text").distinct())


def revealing_terms(texts: DataFrame, min_contexts: int, threshold: float, folder: str) -> DataFrame:
    """``term`` and its highest ``disclosure`` of any entity, of the terms at or above ``threshold``.

    ``texts`` holds each different text once: ``digest``, ``entities`` and ``terms``.
    Entities that stand in the same texts reveal the same terms, so one of them is
    measured for all; a list of thousands of addresses then costs no more than one.
    """
    telling = texts.where(F.size("entities") > 0)
    named = telling.select("digest", F.explode("entities").alias("entity"))
    entities = (named.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"), F.bit_xor(F.xxhash64("digest")).alias("where"))
                .where(F.col("n_entity") >= min_contexts).groupBy("n_entity", "where").agg(F.min("entity").alias("entity")))
    named = store(named.join(entities, "entity").select("digest", "entity", "n_entity"), f"{folder}/named")
    together = (telling.join(named, "digest").select("entity", "n_entity", F.explode("terms").alias("term"))
                .where(F.col("term").rlike(r"[\p{L}\p{N}]")).groupBy("entity", "n_entity", "term").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= min_contexts))
    together = store(together, f"{folder}/together")
    candidates = store(bits_of(together, "term"), f"{folder}/candidates")
    counts = (maybe_in(texts.select(F.explode("terms").alias("term")), "term", candidates)
              .where("maybe").groupBy("term").agg(F.count(F.lit(1)).alias("n_term")))
    own = F.log(F.lit(float(texts.count() + 1)) / F.col("n_entity"))  # information of the entity
    return (together.join(counts, "term")
            .select("term", ((own + F.log(F.col("n_both") / F.col("n_term"))) / own).alias("disclosure"))
            .groupBy("term").agg(F.max("disclosure").alias("disclosure")).where(F.col("disclosure") >= threshold))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_contexts: int = 3,
                       generalise_at: float = 0.8, remove_at: float = 0.9) -> DataFrame:
    """Find personal data and the terms that reveal it.

    Adds ``spans`` to the columns of ``docs`` (in place of a column of that
    name): kind, start and end in code points, end exclusive, by kind and
    then start.  Kinds are :data:`KINDS`, then ``generalised`` and ``removed``
    for every occurrence, in any text, of a term whose disclosure of some
    entity reaches the thresholds.  Terms count once they share
    ``min_contexts`` different texts with the entity; numbers are terms too,
    pattern matches and their parts are not.  A null text has no
    spans; texts are told apart by digest, so ids may be null or repeat.

    Only repeated texts and those that may hold revealing terms are shuffled.
    """
    folder = new_work_dir(docs.sparkSession, "privacy")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = different_texts(docs.select(F.md5(text).alias("digest"), text.alias("text")), folder)
    texts = texts.withColumn("base", base_spans(F.col("text")))
    texts = store(texts.select("digest", _entities(F.col("text"), F.col("base")).alias("entities"),
                               _terms(F.col("text"), F.col("base")).alias("terms")), f"{folder}/texts")
    terms = store(revealing_terms(texts, min_contexts, min(generalise_at, remove_at), folder), f"{folder}/terms")
    removed = F.col("disclosure") >= remove_at
    held = maybe_in(texts.select("digest", F.explode("terms").alias("term")), "term",
                    store(bits_of(terms, "term"), f"{folder}/revealing")).where("maybe")
    marked = (held.join(terms, "term")
              .groupBy("digest").agg(F.collect_list(F.when(removed, F.col("term"))).alias("removed"),
                                     F.collect_list(F.when(~removed, F.col("term"))).alias("generalised")))
    marked = store(marked, f"{folder}/marked")
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.md5(text).alias("digest"))
    told = maybe_in(rows, "digest", store(bits_of(marked, "digest"), f"{folder}/holding"))
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c != "spans"]
    places = _places(F.col("text"), F.col("base"), F.col("removed"), F.col("generalised"))
    holding = (told.where("maybe").join(marked, "digest", "left").withColumn("base", base_spans(F.col("text")))
               .select(*columns, F.when(F.col("removed").isNotNull(), F.concat("base", places)).otherwise(F.col("base")).alias("spans")))
    return told.where("not maybe").select(*columns, base_spans(F.col("text")).alias("spans")).union(holding)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; removed terms leave nothing."""

    def label(at: Column, s: Column) -> Column:
        kind = F.when(s["kind"] == "removed", "").when(s["kind"] == "generalised", "[TERM]").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.when(s["start"] >= at, kind).otherwise("")

    return _rewritten(text, spans, label)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with personal data masked in the text; other columns stay, null texts too."""
    found = find_personal_data(docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text", **options)
    clean = masked(F.col("text"), F.col("spans"))
    return found.select(*[(clean if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
