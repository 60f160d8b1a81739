"""Words that set negative review comments apart from positive ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.keys import with_scalars

#: Letters of any script, each with the accents and other marks that follow it.
WORD = r"(?:\p{L}\p{M}*)+"


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Each word with the negative and positive reviews it occurs in, and their odds ratio.

    A ratio above 1 marks words typical of complaints. Half a review is added
    to each count, so that words of one side only have a finite ratio.
    """
    judged = reviews.where(F.col("has_comment") & F.col("review_sentiment").isin("NEGATIVE", "POSITIVE")).select(
        (F.col("review_sentiment") == "NEGATIVE").alias("negative"), "review_comment_message"
    )
    totals = judged.agg(F.count_if("negative").alias("all_negative"), F.count_if(~F.col("negative")).alias("all_positive"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD), 0))
    counts = judged.select("negative", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if("negative").alias("negative_reviews"), F.count_if(~F.col("negative")).alias("positive_reviews")
    )

    def odds(having: str, total: str) -> F.Column:
        return (F.col(having) + 0.5) / (F.col(total) - F.col(having) + 0.5)

    ratio = odds("negative_reviews", "all_negative") / odds("positive_reviews", "all_positive")
    return with_scalars(counts, totals).select("word", "negative_reviews", "positive_reviews", ratio.alias("odds_ratio"))
