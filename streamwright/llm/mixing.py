"""Mix sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's target repetition rate.  The number comes from inverting the
distribution at a uniform value hashed from the document, so it needs no
coordination, and the same seed always gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwright.llm.groups import store
from streamwright.session import new_work_dir

LARGEST_MEAN = 16.0  # a larger rate is a sum of independent counts of at most this mean
TABLE_SIZE = 96  # values in a cumulative table; beyond it the probability is below 1e-40


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, source_col: str,
                     text_col: str, folder: str) -> DataFrame:
    """Per source: bytes, and the rate that brings it to its share of all bytes."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + F.lit(1)).alias("bytes"))
    if weights is None:
        weight = F.pow(F.col("bytes").cast("double"), temperature)
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(F.when(F.col("source").isNotNull(), F.try_element_at(given, F.col("source").cast("string"))).cast("double"), F.lit(0.0))
    weighed = store(sizes.withColumn("weight", weight), f"{folder}/weights")
    total = weighed.agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    if not total.weight:
        return weighed.select("source", "bytes", F.lit(0.0).alias("rate"))
    return weighed.select("source", "bytes", (F.col("weight") / F.lit(total.weight) * F.lit(float(total.bytes)) / F.col("bytes")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, seed: int = 0,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                copy_col: str | None = None) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights.

    ``weights`` gives each source's share of the bytes (up to a common factor;
    a source not named gets none).  Without it, shares are the sources' bytes
    to the power ``temperature``.  The expected total size stays as it is.
    Returns the columns of ``docs``, rows in a random order, and if
    ``copy_col`` is given, the number of the copy from 1 there (in place of a
    column of that name).  Documents with a null source are one more source,
    which a given ``weights`` does not name; equal rows are repeated alike.
    """
    folder = new_work_dir(docs.sparkSession, "mixing")
    rates = repetition_rates(docs, weights, temperature, source_col, text_col, folder)
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    mean = F.col("rate") / parts
    step = lambda acc, k: F.struct((acc["p"] * mean / k).alias("p"), (acc["sum"] + acc["p"] * mean / k).alias("sum"),
                                   F.concat(acc["table"], F.array(acc["sum"] + acc["p"] * mean / k)).alias("table"))
    zero = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("table"))
    table = F.aggregate(F.sequence(F.lit(1), F.lit(TABLE_SIZE)), zero, step, lambda acc: acc["table"])
    rates = store(rates.select("source", parts.alias("parts"), table.alias("table")), f"{folder}/rates")

    spread = lambda *what: F.xxhash64(F.lit(seed), *what, F.col("row." + id_col), F.col("row." + text_col))
    uniform = lambda i: (spread(F.lit("count"), i).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    drawn = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0),
                        lambda acc, i: acc + F.size(F.filter("table", lambda below: below < uniform(i))))
    rows = docs.select(F.struct("*").alias("row"))
    mixed = (rows.join(rates, F.col("row." + source_col).eqNullSafe(F.col("source")))
             .withColumn("count", drawn).where("count > 0")
             .select("row", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
             .withColumn("order", spread(F.lit("order"), F.col("copy")))
             .repartition("order").sortWithinPartitions("order"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != copy_col]
    return mixed.select(*kept, *([F.col("copy").alias(copy_col)] if copy_col else []))
