"""Search an index that is too large for one task by routing each text only to the shards that can match it.

Within a shard, the score of any indexed unit for a passage is at most the sum of the maximum scores of the
passage's terms. A join on the terms computes this upper bound, so only shards that would return no results are
pruned. The texts are scanned twice regardless of the shard count: once to extract terms and once to be routed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.frames import Columns, map_ordered_groups, slice_batches
from gridframe.operators.bloom import build_bloom_filter, filter_might_contain
from gridframe.operators.sets import union_sources
from gridframe.operators.skew import salted_join
from gridframe.session import stage, staging

# Target bytes of text per task. A shard is replicated to one extra task for each multiple routed to it.
TASK_BYTES = 256 << 20

# Takes a shard's tables and returns a function that searches the shard for a batch of texts.
Loader = Callable[..., Callable[[pa.RecordBatch], Columns]]


@staging
def find_routes(terms: DataFrame, postings: DataFrame, threshold: float) -> DataFrame:
    """Return ``row``, ``bytes`` and ``shard`` for each shard in which a passage of the row may reach ``threshold``.

    ``terms`` lists each ``term`` per ``row`` and ``passage``; ``postings`` has ``term``, ``shard`` and ``score``.
    A Bloom filter drops most unindexed terms before they are staged, and the join salts frequent terms.
    """
    term_bounds = stage(
        postings.groupBy("term", "shard").agg(F.max("score").alias("bound")), "bounds"
    )
    candidate_terms = stage(
        filter_might_contain(
            terms, ["term"], build_bloom_filter(term_bounds, ["term"])
        ),
        "terms",
    )
    passage_bounds = (
        salted_join(candidate_terms, term_bounds, ["term"])
        .groupBy("row", "bytes", "passage", "shard")
        .agg(F.sum("bound"))
    )
    return (
        passage_bounds.filter(F.col("sum(bound)") >= threshold)
        .select("row", "bytes", "shard")
        .distinct()
    )


@staging
def search_shards(
    texts: DataFrame,
    routes: DataFrame,
    tables: Sequence[DataFrame],
    load: Loader,
    schema: str,
) -> DataFrame:
    """Search the shards that ``routes`` assigns to each text and return the results.

    ``texts`` must have the text as its first column and a ``row`` column. Each of ``tables`` must have a ``shard``
    column and rows for every routed shard. Each task holds one shard in memory and streams its texts.
    """
    salt_counts = stage(
        routes.groupBy("shard").agg(
            F.expr(f"sum(bytes) DIV {TASK_BYTES} + 1 AS salts")
        ),
        "shard-sizes",
    )
    assignments = salted_join(routes, salt_counts, ["shard"]).selectExpr(
        "row", "shard", "pmod(row, salts) AS salt"
    )
    candidate_texts = stage(
        filter_might_contain(texts, ["row"], build_bloom_filter(routes, ["row"])),
        "texts",
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    sources = [
        salted_join(table, salt_counts, ["shard"]).withColumn("salt", exploded_salts)
        for table in tables
    ]
    sources.append(salted_join(candidate_texts, stage(assignments, "tasks"), ["row"]))
    columns_by_phase = [df.columns for df in (*tables, texts)]

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_tables = []
        for phase, phase_batches in groupby(
            batches, lambda batch: batch["phase"][0].as_py()
        ):
            projected = (
                batch.select(columns_by_phase[phase]) for batch in phase_batches
            )
            if phase < len(columns_by_phase) - 1:
                shard_tables.append(pa.Table.from_batches(projected))
            else:
                yield from map(load(*shard_tables), slice_batches(projected))

    combined = union_sources(
        *(
            source.withColumn("phase", F.lit(phase))
            for phase, source in enumerate(sources)
        )
    )
    combined = combined.withColumn(
        "task", F.expr("shiftleft(bigint(shard), 32) + salt")
    )
    return map_ordered_groups(combined, "task", "phase", search_shard, schema)
