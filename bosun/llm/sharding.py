"""A uniform shuffle of a table into shards of exact size.

Rows fall into blocks by a hash. A matrix then says how many rows each block sends to each
shard. It is drawn from the hypergeometric law that a uniform shuffle of all rows implies, so
the shards' sizes are exact and no row has to know of the others. Each block permutes its rows
and deals them out by its line of the matrix; each shard permutes what it has received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCKS = 256


def _let(value: str, name: str, body: str) -> str:
    """SQL that computes `value` once and names it in `body`."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _uniform(*parts: str) -> str:
    return f"(shiftrightunsigned(xxhash64({', '.join(parts)}), 11) / 9007199254740992D)"


def _hypergeometric(marked: str, drawn: str, total: str, uniform: str) -> str:
    """SQL that draws how many of `drawn` rows are among the `marked` ones of `total`.

    Inverts the distribution function from the mode outwards: first up, then down. Weights are
    taken relative to the mode's. Values more than ten standard deviations away, whose
    probability is below the precision of a double, are left out."""
    up = "(p.k - x + 1D) * (p.n - x + 1D) / (x * (p.t - p.k - p.n + x + 0D))"
    down = "(x + 1D) * (p.t - p.k - p.n + x + 1D) / ((p.k - x + 0D) * (p.n - x + 0D))"
    above = "if(q.hi > q.m, sequence(q.m + 1, q.hi), cast(array() as array<bigint>))"
    below = "if(q.lo < q.m, sequence(q.m - 1, q.lo), cast(array() as array<bigint>))"

    def weight(values, ratio):
        return (f"aggregate({values}, named_struct('w', 1D, 's', 0D), (a, x) -> "
                f"{_let(f'a.w * {ratio}', 'w', 'named_struct(\"w\", w, \"s\", a.s + w)')}, a -> a.s)")

    def walk(values, ratio, left):
        step = "named_struct('w', w, 'left', a.left - w, 'at', if(a.left > 0, x, a.at))"
        return (f"aggregate({values}, named_struct('w', 1D, 'left', {left}, 'at', q.m), (a, x) -> "
                f"{_let(f'a.w * {ratio}', 'w', step)}, a -> a.at)")

    found = _let(f"{uniform} * (1D + s.up + s.down)", "u",
                 f"if(u <= 1D, q.m, if(u <= 1D + s.up, {walk(above, up, 'u - 1D')}, {walk(below, down, 'u - 1D - s.up')}))")
    sums = _let(f"named_struct('up', {weight(above, up)}, 'down', {weight(below, down)})", "s", found)
    least, most = "greatest(0L, p.n + p.k - p.t)", "least(p.n, p.k)"
    mode = f"greatest({least}, least({most}, cast(floor((p.n + 1D) * (p.k + 1D) / (p.t + 2D)) as bigint)))"
    reach = "cast(40 + 10 * sqrt(p.n * (p.k / greatest(p.t, 1L)) * (1 - p.k / greatest(p.t, 1L))) as bigint)"
    window = _let(f"named_struct('m', {mode}, 'r', {reach})", "o",
                  _let(f"named_struct('m', o.m, 'lo', greatest({least}, o.m - o.r), 'hi', least({most}, o.m + o.r))", "q", sums))
    return _let(f"named_struct('k', {marked}, 'n', {drawn}, 't', {total})", "p", window)


def communication_matrix(block_sizes: DataFrame, shards: int, blocks: int, seed: int) -> DataFrame:
    """How many rows each block sends to each shard: `block`, `sent` (array by shard).

    `block_sizes` has `block` and `n`. The blocks are halved again and again; each time the
    left half's share of every shard is drawn, given what both halves hold together. `blocks`
    is a power of two, and the matrix has blocks x shards cells, whatever the table's size."""
    sizes = block_sizes.agg(F.map_from_entries(F.collect_list(F.struct("block", "n"))).alias("found"))
    tree = sizes.select(F.expr(f"transform(sequence(0, {blocks - 1}), b -> coalesce(found[b], 0L))").alias("sizes"))
    total = "aggregate(sizes, 0L, (a, n) -> a + n)"
    room = f"transform(sequence(0, {shards - 1}), s -> {total} div {shards} + if(s < {total} % {shards}, 1L, 0L))"
    tree = tree.select("sizes", F.lit(0).alias("block"), F.expr(room).alias("sent"))
    width = blocks
    while width > 1:
        width //= 2
        one = _hypergeometric("sent[s]", "a.n", "a.t", _uniform(str(seed), str(width), "block", "s"))
        step = _let(one, "d", "named_struct('n', a.n - d, 't', a.t - sent[s], 'out', concat(a.out, array(d)))")
        left = (f"aggregate(sequence(0, {shards - 1}), named_struct('n', aggregate(slice(sizes, block + 1, {width}), 0L, (a, n) -> a + n), "
                f"'t', aggregate(sent, 0L, (a, n) -> a + n), 'out', cast(array() as array<bigint>)), (a, s) -> {step}, a -> a.out)")
        tree = tree.withColumn("part", F.expr(left))
        halves = (f"array(named_struct('block', block, 'sent', part), named_struct('block', block + {width}, "
                  "'sent', zip_with(sent, part, (a, b) -> a - b)))")
        tree = tree.select("sizes", F.explode(F.expr(halves)).alias("half")).select("sizes", "half.*")
    return tree.select("block", "sent")


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 1, blocks: int = BLOCKS) -> DataFrame:
    """All rows with `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. The place of a row follows from its values, the seed
    and the rest of the table, so a repeated task gives the same answer. Rows alike in every
    column take places of their own; null is a value like others. Columns of the input that are
    called shard or slot are replaced. Columns of map type can't be hashed and must be left out."""
    if blocks & (blocks - 1):
        raise ValueError("blocks must be a power of two")
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    values = [F.col(f"`{c}`") for c in kept]
    keyed = rows.select(F.struct(*values).alias("row"), F.xxhash64(F.lit(seed), *values).alias("key"))
    keyed = keyed.select("row", "key", F.pmod("key", F.lit(blocks)).cast("int").alias("block"))
    sent = communication_matrix(keyed.groupBy("block").agg(F.count("*").alias("n")), shards, blocks, seed)
    until = F.expr("transform(sequence(1, size(sent)), i -> aggregate(slice(sent, 1, i), 0L, (a, n) -> a + n))")
    turn = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), "key"), "key"))
    dealt = (keyed.withColumn("turn", turn).join(F.broadcast(sent.select("block", until.alias("until"))), "block")
             .select("row", F.expr("size(filter(until, u -> u < turn))").alias("shard"),
                     F.xxhash64(F.lit(seed + 2), "key", "turn").alias("place"))
             .withColumn("part", F.pmod("place", F.lit(blocks)).cast("int")))
    parts = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    slot = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place")) - 1 + F.col("before")
    return (dealt.join(F.broadcast(parts.select("shard", "part", before.alias("before"))), ["shard", "part"])
            .select("row.*", "shard", slot.alias("slot")))


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Deals all documents into 24 shards whose row counts are at most one apart."""
    text = F.col("text")
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
