"""Near-duplicate texts by an exact Jaccard join of word n-gram sets.

1. Texts with the same set form one class. A set is ordered by its hashed tokens (the n-grams).
2. Two similar sets must share tokens among the first ones of each, its prefix. The prefixes are extended, so
   that several shared tokens are due. Classes with fewer repeated prefix tokens have no partner and leave.
3. The others are indexed: by single tokens where those are rare, and by combinations of two neighbouring
   tokens where they are frequent, which unrelated texts with a common passage seldom share.
4. Classes with a common index entry are verified against each other in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table
from txfeatures.llm.storage import stored
from txfeatures.llm.word_hashes import mixed, shingle_set
from txfeatures.operators.components import smallest_reachable

#: Tokens of more texts than this are indexed in combination.
FREQUENT = 30
#: One prefix token more for every so many tokens.
EXTENSION = 16
TILE = 512
#: Ids up to this number (16 MB) are sent to all executors instead of moving the texts to them.
BROADCAST_IDS = 2_000_000


def least_overlap(n, percent: int):
    """Tokens that a set of ``n`` must share with any similar one (for numbers and columns)."""
    return -((-n * percent) // 100)


def set_class(tokens: np.ndarray) -> int:
    """A hash of the whole set, which stands for its class."""
    return int(mixed(np.array([tokens.sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0])


def read_sets(docs: DataFrame, schema: str, build, size: int) -> DataFrame:
    """Run ``build(id, tokens)`` on the token set of every text; it returns the columns of its rows."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = [build(i.as_py(), shingle_set(t.as_py(), size)) for i, t in zip(part.column("id"), part.column("text"))]
                columns = [[row[k] for row in rows] for k in range(len(names))]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) if isinstance(c[0], np.ndarray) else pa.array(c)
                                                  for c in columns], names)

    return docs.mapInArrow(run, schema)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with these ids."""
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "id", "left_semi")


def single_tokens(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``token, cls`` for the extended prefix of every text."""
    def build(_, tokens: np.ndarray) -> tuple:
        n = len(tokens)
        prefix = tokens[:n - least_overlap(n, percent) + 1 + n // EXTENSION] if n else tokens
        return prefix.view(np.int64), np.full(len(prefix), set_class(tokens))

    return read_sets(docs, "token long, cls long", build, size)


def token_pairs(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``token, cls`` for the combinations of two neighbouring tokens of every text.

    Similar sets A and B differ in e tokens at most, and each can part only one pair of neighbours of the
    common order. So among the first e + 2 common tokens two are neighbours in both, and these lie within
    the first 2e + 2 of each.
    """
    def build(_, tokens: np.ndarray) -> tuple:
        n = len(tokens)
        # The largest similar union has n * 100 / percent tokens, and (100 - percent) % of these may differ.
        differing = n * (100 - percent) // percent
        head = tokens[:2 * differing + 2]
        pairs = mixed(head[:-1] * np.uint64(3) + head[1:]) if n > 1 else head
        return pairs.view(np.int64), np.full(len(pairs), set_class(tokens))

    return read_sets(docs, "token long, cls long", build, size)


def shared_entries(entries: DataFrame) -> DataFrame:
    """``token, hub, uses`` of the index entries that more than one class has; the hub is its least class."""
    return (entries.groupBy("token").agg(F.min("cls").alias("hub"), F.max("cls").alias("last"), F.count("*").alias("uses"))
            .where("hub <> last").drop("last"))


def main_groups(hits: DataFrame, partners: DataFrame) -> DataFrame:
    """``hub, cls`` by rare single tokens, without the groups that hold only a few tokens of a class.

    Two similar classes share half of the due tokens here, or else by frequent ones. Each class may leave its
    smallest groups while these hold less than a quarter of its due tokens: what both leave is then less
    than what they share, so one common group remains.
    """
    held = (hits.groupBy("cls", "hub").agg(F.count("*").alias("held"))
            .join(partners.select("cls", "due", "copies"), "cls").withColumn("held", F.col("held") / F.col("copies")))
    smallest = W.partitionBy("cls").orderBy("held", "hub").rowsBetween(W.unboundedPreceding, W.currentRow)
    return held.withColumn("left", F.sum("held").over(smallest)).where(F.col("left") >= F.col("due") / 4).select("hub", "cls")


def of_similar_size(groups: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``groups`` (``hub``, ``cls``) parted by set size (``sizes``: ``cls``, ``n``), without classes left alone.

    Sizes of similar sets differ by a factor of 100 / ``percent`` at most, so on a scale of such steps they
    are at the same level or one apart. Each class joins the groups of its own level and of the next; a group
    without a class of its own level only repeats the one below.
    """
    # A slightly larger step keeps rounding from moving a size by one level too many.
    level = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100.1 / percent)))
    placed = (groups.join(sizes, "cls").withColumn("level", level)
              .select("hub", "cls", F.explode(F.array(F.struct(F.col("level").alias("at"), F.lit(1).alias("own")),
                                                      F.struct((F.col("level") + 1).alias("at"), F.lit(0).alias("own")))).alias("p"))
              .select(F.xxhash64("hub", "p.at").alias("hub"), "cls", "p.own"))
    useful = placed.groupBy("hub").agg(F.count("*").alias("members"), F.sum("own").alias("own")).where("members > 1 and own > 0")
    return placed.join(useful.select("hub"), "hub").select("hub", "cls")


def links_within(ids: np.ndarray, tokens: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets of one tile: each set with the least one of its group in the tile."""
    sizes = np.array([len(t) for t in tokens])
    _, where, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(tokens)), sizes)[shared[where]]
    col = column[where[shared[where]]]
    common = np.zeros((len(tokens), len(tokens)))
    order = np.argsort(col, kind="stable")
    row, col = row[order], col[order]
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(col, [start, start + 4096])
        part = np.zeros((len(tokens), min(4096, int(shared.sum()) - start)), np.float32)
        part[row[a:b], col[a:b] - start] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(tokens))
    while True:
        new = np.where(linked, label, len(tokens)).min(axis=1)
        if (new == label).all():
            break
        label = new
    return [(int(ids[i]), int(ids[k])) for i, k in enumerate(label) if i != k]


def verified_links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: enough links to join all similar classes that are in one group (``hub``, ``cls``).

    A group that exceeds a tile is dealt into blocks of half a tile, and each pair of blocks is one tile.
    """
    half = TILE // 2
    sized = groups.groupBy("hub").agg(F.ceil(F.count("*") / half).cast("int").alias("blocks"))
    dealt = groups.join(sized, "hub").withColumn("own", F.pmod(F.xxhash64("cls"), F.col("blocks")).cast("int"))
    small = dealt.where("blocks <= 2").select(F.xxhash64("hub").alias("tile"), "cls")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    large = (dealt.where("blocks > 2").select("hub", "cls", "own", other).where("own <> other")
             .select(F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "cls"))
    tiles = small.unionByName(large)
    bins = max(1, tiles.count() // (2 * TILE))
    full = tiles.join(sets, "cls").withColumn("bin", F.pmod("tile", F.lit(bins)))

    def verify(table: pa.Table) -> pa.Table:
        tile, ids = table.column("tile").to_numpy(), table.column("id").to_numpy()
        tokens = [np.frombuffer(t.as_py(), np.uint64) for t in table.column("tokens")]
        order = np.lexsort((ids, tile))
        found = []
        for part in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
            found += links_within(ids[part], [tokens[i] for i in part], percent)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return full.select("bin", "tile", "id", "tokens").groupBy("bin").applyInArrow(verify, "a long, b long")


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                          percent: int = 75) -> DataFrame:
    """``id_col, n_shingles, component_id`` of every row.

    Texts are lower-cased (A-Z) and cut into words; a text's set holds its distinct windows of ``size`` words, or
    its whole word sequence if that is shorter. Texts are linked if their sets have at least ``percent`` % of
    their union in common; the component is the least id reachable by links. Null texts and texts without
    words have an empty set and only themselves. Repeated ids count as one text for the links; every row is
    returned. Other columns are ignored; an empty table gives an empty result. Ids are whole numbers.

    Sets and tokens are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    members = stored(read_sets(texts, "id long, cls long, n long", lambda i, t: (i, set_class(t) if len(t) else None, len(t)), size),
                     "set-classes")
    classes = members.where("n > 0").groupBy("cls").agg(F.min("id").alias("id"), F.max("n").alias("n"), F.count("*").alias("copies"))

    prefix = single_tokens(texts, size, percent)
    hits = stored(prefix.join(shared_entries(prefix), "token"), "shared-tokens")
    # Copies repeat the tokens of their class. A partner has at least percent % of the tokens.
    due = F.floor(-F.floor(-F.col("n") * percent / 100) / EXTENSION) + 1
    rare = F.col("uses") <= FREQUENT
    counted = hits.groupBy("cls").agg(F.count("*").alias("shared"), F.count_if(~rare).alias("frequent")).join(classes, "cls")
    partners = stored(counted.where(F.col("shared") >= due * F.col("copies"))
                      .select("cls", "id", "n", "copies", due.alias("due"), (F.col("frequent") * 2 >= due * F.col("copies")).alias("combine")),
                      "partner-classes")

    by_token = main_groups(hits.where(rare), partners)
    pairs = token_pairs(texts_of(texts, partners.where("combine").select("id")), size, percent)
    by_pair = pairs.join(shared_entries(pairs), "token").select("hub", "cls")
    candidates = stored(by_token.unionByName(by_pair).distinct(), "candidates")
    groups = stored(of_similar_size(candidates, partners.select("cls", "n"), percent), "partner-groups")

    sets = read_sets(texts_of(texts, partners.select("id")), "id long, cls long, tokens binary",
                     lambda i, t: (i, set_class(t), t.tobytes()), size)
    components = smallest_reachable(verified_links(groups, sets, percent))
    named = classes.join(components, F.col("id") == F.col("node"), "left").select("cls", F.coalesce("component", "id").alias("component"))
    return (members.join(named, "cls", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(raw_table(spark, base_dir, "documents"))
