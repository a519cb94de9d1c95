"""Near-duplicate detection with MinHash LSH that avoids enumerating all pairs in a bucket.

1. Documents with identical shingle sets are deduplicated to one representative.
2. LSH banding groups similar representatives into buckets. Each member is paired with its bucket's hub, the most
   central member.
3. Candidate pairs are filtered by signature, then verified against their full shingle sets.
4. Buckets whose members all belong to one connected component are resolved. Members of the remaining buckets go
   through an exact similarity join on their rarest shingles, so matches between non-hub members are not missed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.components import connected_components
from farehouse.llm.minhash import MinHash
from farehouse.llm.runtime import store, summary
from farehouse.operators.ranking import top_n_per_group
from farehouse.session import materialize_with_metrics


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component of near duplicates, and that document is kept.
    Null, empty or blank texts never match. Neither do rows with a null id, which are kept with a null component.
    Rows sharing an id count as one document, so duplicate rows each get the same result. Other columns are ignored.
    """
    texts_df = docs.select("doc_id", "text")
    sketches_df = store(
        texts_df.select("doc_id", minhash.sketch("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representatives_df = store(
        sketches_df.filter(is_comparable)
        .groupBy("digest", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    components_df = _with_component(
        representatives_df.select("digest", "doc_id"),
        _find_components(representatives_df, texts_df, minhash),
    )
    members_df = sketches_df.select("doc_id", "n_shingles", "digest").join(
        components_df.drop("doc_id"), "digest", "left"
    )
    component = when(is_comparable, col("component")).otherwise(col("doc_id"))
    return members_df.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row of ``docs`` per near-duplicate group, with all its columns. Rows with a null id are always kept.

    The ids to deduplicate are aggregated without the text column, so only the texts of duplicate ids are ranked.
    """
    groups_df = near_duplicate_groups(docs, minhash).filter(col("doc_id").isNotNull())
    id_stats_df = groups_df.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), count("*").alias("copies")
    )
    affected_ids_df, metrics = materialize_with_metrics(
        id_stats_df.filter("NOT kept OR copies > 1"), store, repeated=count_if("kept")
    )

    rows_df = docs.select("doc_id", struct("*").alias("row"))
    deduped_df = rows_df.join(affected_ids_df, "doc_id", "left_anti")
    if metrics["repeated"]:
        duplicates_df = store(
            rows_df.join(affected_ids_df.filter("kept"), "doc_id", "left_semi")
        )
        deduped_df = deduped_df.union(
            top_n_per_group(
                duplicates_df, ["doc_id"], [xxhash64("row.text")], 1, "copy"
            ).drop("copy")
        )
    return deduped_df.select("row.*")


def _find_components(
    representatives_df: DataFrame, texts_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find the connected components of near duplicates among the representative documents."""
    buckets_df = minhash.buckets(representatives_df)
    bucket_members_df = store(
        buckets_df.join(
            summary(buckets_df, "bucket", size=count("*")).filter("size > 1"), "bucket"
        )
    )

    # The total size of a document's buckets estimates how central it is within its group.
    tie_breaker = pmod(xxhash64("doc_id"), lit(1 << 20)) / (1 << 20)
    centrality_df = store(
        bucket_members_df.groupBy("doc_id").agg(
            (F.sum("size") + tie_breaker).alias("centrality")
        )
    )
    hubs_df = summary(
        bucket_members_df.join(centrality_df, "doc_id"),
        "bucket",
        hub=max_by("doc_id", "centrality"),
    )
    candidates_df = (
        bucket_members_df.join(hubs_df, "bucket")
        .filter("doc_id != hub")
        .select("doc_id", "hub")
    )

    signatures_df = representatives_df.join(
        centrality_df, "doc_id", "left_semi"
    ).select("doc_id", "signature")
    # Deduplicate first, since duplicate rows would fan out in every join with the shingle sets.
    candidate_docs_df = texts_df.join(signatures_df, "doc_id").distinct()
    sets = store(
        candidate_docs_df.select(
            "doc_id", "signature", minhash.shingles("text").alias("set")
        )
    )
    components_df = connected_components(_confirmed(candidates_df, sets, minhash))

    unresolved_df = store(
        sets.select("doc_id", "set").join(
            _find_unresolved_members(bucket_members_df, components_df), "doc_id"
        )
    )
    extra_edges_df = _confirmed(
        _find_candidate_pairs(unresolved_df, minhash), sets, minhash
    )
    return connected_components(components_df.union(extra_edges_df))


def _with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        components_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined_df.withColumn("component", coalesce("component", "doc_id"))


def _confirmed(pairs: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the near-duplicate pairs. Full shingle sets are joined only for pairs that pass the signature check."""

    def filter_pairs(
        candidates_df: DataFrame,
        column: str,
        predicate: Callable[[Column, Column], Column],
    ) -> DataFrame:
        for side in ("one", "other"):
            candidates_df = candidates_df.join(
                sets.select("doc_id", column).toDF(side, f"of_{side}"), side
            )
        return candidates_df.filter(predicate(col("of_one"), col("of_other"))).select(
            "one", "other"
        )

    signature_matches_df = filter_pairs(
        pairs.toDF("one", "other").distinct(), "signature", minhash.signatures_agree
    )
    return filter_pairs(signature_matches_df, "set", minhash.sets_agree)


def _find_unresolved_members(
    bucket_members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for members of buckets with unchecked pairs and multiple components."""
    labelled_df = _with_component(bucket_members_df.filter("size > 2"), components_df)
    unresolved_buckets_df = summary(
        labelled_df, "bucket", mixed=F.min("component") < F.max("component")
    ).filter("mixed")
    return (
        labelled_df.join(unresolved_buckets_df, "bucket", "left_semi")
        .select("doc_id", "component")
        .distinct()
    )


def _find_candidate_pairs(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return candidate pairs that include every near-duplicate pair spanning two components.

    For each shingle, members of the largest component are paired only with members of other components, so a
    large group of near duplicates that is already connected generates no pairs within itself.
    """
    postings_df = store(_select_rare_shingles(sets, minhash))
    component_stats_df = postings_df.groupBy("shingle", "component").agg(
        count("*").alias("members"), F.min("size").alias("size")
    )
    largest_component = F.max(struct("members", "component"))["component"]
    shingle_stats_df = summary(
        component_stats_df,
        "shingle",
        largest=largest_component,
        least_size=F.min("size"),
    )
    doc_can_match = minhash.reaches(col("room"), expr("size + least_size"))
    postings_df = store(
        postings_df.join(shingle_stats_df, "shingle").filter(doc_can_match)
    )

    left_df = postings_df.filter("component != largest").alias("one")
    right_df = postings_df.alias("other")
    pairs = left_df.join(right_df, "shingle").filter(
        "other.component = other.largest OR other.component < one.component"
    )
    pair_can_match = minhash.reaches(
        least("one.room", "other.room"), expr("one.size + other.size")
    )
    return pairs.filter(pair_can_match).select("one.doc_id", "other.doc_id")


def _select_rare_shingles(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Select the shingles that could be the rarest one a document shares with a match in another component.

    ``room`` counts the shingle and all more frequent ones in the document, giving an upper bound on the overlap.
    Shingles of common passages fall outside the prefix and are pruned. This is the prefix filter of Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    shingles_df = sets.select(
        "doc_id",
        "component",
        size("set").alias("size"),
        explode("set").alias("shingle"),
    )
    frequencies_df = summary(
        shingles_df,
        "shingle",
        holders=count("*"),
        shared=F.min("component") < F.max("component"),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    ranked_df = shingles_df.join(frequencies_df.filter("shared"), "shingle").withColumn(
        "room", row_number().over(frequency_window)
    )
    return ranked_df.filter(minhash.reaches(col("room"), expr("size + room"))).drop(
        "holders", "shared"
    )
