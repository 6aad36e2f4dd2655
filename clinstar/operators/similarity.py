"""Near-duplicate titles: pairs of trials whose title word sets have Jaccard similarity >= 0.8.

An exact set-similarity self-join with prefix filtering (Vernica, Carey and Li,
SIGMOD 2010).  Words are ordered by global frequency, rarest first; two sets
with Jaccard >= t must share a word among the first ``|s| - ceil(t*|s|) + 1``
words of each, and their first two or three shared words lie hardly further back.
A rare word alone makes sets candidates.  A common one does so only together with
the next shared word or two, so that few sets meet by chance however many there are.
Identical word sets are grouped first: their pairs qualify with similarity 1 and
are part of the answer, not candidates.  Every candidate is verified with the exact
Jaccard value, so recall is 100%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.sources.shared import keep

THRESHOLD_NUM, THRESHOLD_DEN = 4, 5  # Jaccard >= 0.8, compared in integers
BY_CHANCE = 10  # sets that may be expected to share a key without being similar
MOST_WORDS = 3  # in a key; different sets that qualify share four words at least


def word_set(col: str):
    """Distinct maximal runs of letters and digits, lower-cased, sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(F.col(col)), F.lit(r"[\p{L}\p{Nd}]+"), 0)))


def shared_word_keys(words: Column, found: Column, sets: Column) -> Column:
    """Keys of a set of words, rarest first, of which two similar sets have one in common.

    A key stands for the first words that two sets share: one word, or up to ``MOST_WORDS`` where
    fewer would bring more than ``BY_CHANCE`` sets together.  ``found`` says in how many of all
    ``sets`` each word is.  ``most`` is how many words a set with this key can still share.
    """
    n = F.size(words)
    skipped = n - F.floor((n * THRESHOLD_NUM + THRESHOLD_DEN - 1) / THRESHOLD_DEN).cast("int")

    def keys_from(start: Column, chosen: list[Column], expected: Column) -> Column:
        last = F.least(skipped + len(chosen), n - 1)

        def keys_with(at: Column) -> Column:
            key, together = [*chosen, words[at]], expected * found[at] / sets
            ready = F.array(F.struct(F.xxhash64(*key).alias("key"), (n - at - 1 + len(key)).alias("most")))
            if len(key) < MOST_WORDS:
                ready = F.when(together <= BY_CHANCE, ready).otherwise(keys_from(at + 1, key, together))
            return F.when(found[at] > 1, ready).otherwise(F.slice(ready, 1, 0))  # nobody shares a word found once

        places = F.when(start <= last, F.sequence(start, last)).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.transform(places, keys_with))

    return keys_from(F.lit(0), [], sets.cast("double"))


def near_duplicates(stg: DataFrame, id_col: str = "source_id", title: str = "full_title") -> DataFrame:
    """(a_id, b_id, similarity) for ids whose titles have similar word sets; the best similarity of each pair."""
    docs = stg.where(F.col(id_col).isNotNull() & F.col(title).isNotNull())
    docs = docs.select(F.col(id_col).alias("id"), F.concat_ws(" ", word_set(title)).alias("text")).where("text <> ''")
    docs = keep(docs.withColumn("set_id", F.unhex(F.md5("text"))))
    sets = docs.select("set_id", "text").distinct()

    # Global word frequencies fix the prefix order (rarest first, ties by word); numbers stand for the words.
    exploded = sets.select("set_id", F.explode(F.split("text", " ")).alias("w"))
    freq = keep(exploded.groupBy("w").agg(F.count("*").alias("f"))).withColumn("w_no", F.monotonically_increasing_id())
    ordered = exploded.join(freq, "w").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("f", "w_no"))).alias("o"))
    ordered = keep(ordered.select("set_id", F.col("o.w_no").alias("words"), F.col("o.f").cast("array<int>").alias("found")))
    ordered = ordered.withColumn("s", F.monotonically_increasing_id())
    keys = shared_word_keys(F.col("words"), F.col("found"), F.lit(ordered.count()))
    prefixes = ordered.select("s", F.size("words").alias("n"), F.explode(keys).alias("k")).select("s", "n", "k.*")
    a, b = prefixes.alias("a"), prefixes.alias("b")
    enough = F.least("a.most", "b.most") * (THRESHOLD_NUM + THRESHOLD_DEN) >= (F.col("a.n") + F.col("b.n")) * THRESHOLD_NUM
    candidates = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.s") < F.col("b.s")) & enough)
        .select(F.col("a.s").alias("n1"), F.col("b.s").alias("n2"))
        .distinct()
    )
    inter, union = F.size(F.array_intersect("w1", "w2")), F.size(F.array_union("w1", "w2"))
    texts = ordered.select("s", "set_id", "words")
    similar = (
        candidates.join(texts.toDF("n1", "s1", "w1"), "n1")
        .join(texts.toDF("n2", "s2", "w2"), "n2")
        .where(inter * THRESHOLD_DEN >= union * THRESHOLD_NUM)
        .select("s1", "s2", (inter / union).alias("similarity"))
    )
    # Trials sharing one word set: all their pairs qualify with similarity 1.
    first, second = docs.select(F.col("set_id").alias("s1"), F.col("id").alias("i")), docs.select(F.col("set_id").alias("s2"), F.col("id").alias("j"))
    same = first.join(second, (F.col("s1") == F.col("s2")) & (F.col("i") < F.col("j"))).select("i", "j", F.lit(1.0).alias("similarity"))
    pairs = similar.join(first, "s1").join(second, "s2").select("i", "j", "similarity").unionByName(same)
    # An id can stand for several rows, so a pair can qualify more than once.
    return (
        pairs.where("i <> j")
        .groupBy(F.least("i", "j").alias("a_id"), F.greatest("i", "j").alias("b_id"))
        .agg(F.max("similarity").alias("similarity"))
        .orderBy("a_id", "b_id")
    )


def near_duplicate_titles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from clinstar.plans.reports import staging

    return near_duplicates(staging(spark, source_dir))
