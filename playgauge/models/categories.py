"""Category imputation for packages with no type code, which game reports would otherwise miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lit,
    split,
    struct,
    transform,
)

from playgauge.functions.statistics import max_by_with_tiebreak
from playgauge.functions.usage import is_game, all_not_null
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.ranking import top_n_per_group
from playgauge.plans.scratch import materialize

_SEPARATORS = r"[^\p{L}\p{N}]+"
# Added to every name, so a name with no informative tokens falls back to the most common code.
_WILDCARD_TOKEN = ""
# Votes are scaled to integers so that sums and ties do not depend on row order.
_VOTE_SCALE = 1_000_000


def missing_category_prediction(usage_df: DataFrame) -> DataFrame:
    """Return each package's most frequent code, if any, and the code predicted from its name.

    Each token in the name votes for the most common code among the *other* packages with that
    token, weighted by how strongly they agree. A package's own code is subtracted from the counts,
    which is equivalent to leave-one-out training, so labeled packages can be used to measure
    accuracy.
    """
    packages_df = materialize(_get_most_frequent_codes(usage_df), "packages")
    tokens = array_union(split("pkgName", _SEPARATORS), array(lit(_WILDCARD_TOKEN)))
    tokens_df = packages_df.withColumn("word", explode(tokens))

    counts_df = (
        tokens_df.filter(all_not_null("known_code"))
        .groupBy("word", "known_code")
        .count()
    )
    # The top two codes are enough: leaving one package out can only promote the second to first.
    top_codes_df = (
        top_n_per_group(counts_df, ["word"], [desc("count"), "known_code"], 2)
        .groupBy("word")
        .agg(
            collect_list(struct("count", col("known_code").alias("code"))).alias(
                "leaders"
            )
        )
        .join(counts_df.groupBy("word").agg(F.sum("count").alias("total")), "word")
    )

    def leave_one_out_rank(candidate: Column) -> Column:
        own_count = candidate["code"].eqNullSafe(col("known_code")).cast("long")
        return struct(
            (own_count - candidate["count"]).alias("rank"),
            candidate["code"].alias("code"),
        )

    support = -col("choice.rank")
    agreement = support / (col("total") - all_not_null("known_code").cast("long") + 1)
    predictions_df = (
        skew_safe_join(tokens_df, top_codes_df, ["word"])
        .withColumn("choice", array_min(transform("leaders", leave_one_out_rank)))
        .filter(support > 0)
        .groupBy("pkgName", "choice.code")
        .agg(F.sum(ceil(agreement * agreement * _VOTE_SCALE)).alias("count"))
        .groupBy("pkgName")
        .agg(max_by_with_tiebreak("code", by="count").alias("predicted_code"))
    )
    return packages_df.join(predictions_df, "pkgName", "left").withColumn(
        "predicted_game", is_game("predicted_code")
    )


def _get_most_frequent_codes(usage_df: DataFrame) -> DataFrame:
    counts_df = (
        usage_df.filter(all_not_null("pkgName")).groupBy("pkgName", "type_code").count()
    )
    return counts_df.groupBy("pkgName").agg(
        max_by_with_tiebreak("type_code", by="count").alias("known_code")
    )
