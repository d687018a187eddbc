"""Following page chains that lie in a table.

Every answer of a chain names the next position to ask for, and a position only ever leads
forward. Which answers a chain reaches from its start is found by doubling: the first round
knows each answer's next position, the second the one after that, then four, eight and so on,
while the positions reached so far grow in the same steps. A chain of a million pages takes 20
rounds of joins, and no task ever holds a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators import paging
from landfall.operators.ingest import RETRYABLE
from landfall.operators.ledger import WORK_COMPLETED
from landfall.operators.verdicts import HARVARD
from landfall.session import stored

AT = ["request_id", "position"]


def reached(starts: DataFrame, steps: DataFrame) -> DataFrame:
    """(request_id, position, page_index) of all positions that steps lead to from the starts, these included.

    ``starts``: (request_id, position); ``steps``: (request_id, position, next_position), at most one for each
    position and always forward.
    """
    found = stored(starts.select(*AT, F.lit(1).cast("bigint").alias("page_index")), "reached-positions")
    jumps, length = stored(steps.select(*AT, "next_position"), "jumps"), 1
    while not jumps.isEmpty():
        ahead = found.join(jumps, AT).select(
            "request_id", F.col("next_position").alias("position"), (F.col("page_index") + length).alias("page_index"))
        found = stored(found.unionByName(ahead), "reached-positions")
        farther = jumps.select("request_id", F.col("position").alias("next_position"), F.col("next_position").alias("farther"))
        jumps = stored(jumps.join(farther, ["request_id", "next_position"]).select(*AT, F.col("farther").alias("next_position")), "jumps")
        length *= 2
    return found


def follow(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per position that each request's chain asks for, in the order of ``page_index``.

    ``requests``: (request_id, start_position); ``answers``: one judged answer per request and position, with its
    exchange_id. A chain goes on after a completed page that isn't the last, as long as it moves forward.
    """
    goes_on = (F.col("status") == WORK_COMPLETED) & ~F.coalesce("is_last", F.lit(True)) & (F.col("next_position") > F.col("position"))
    answers = answers.withColumn("next_position", F.when(goes_on, F.col("next_position")))
    pages = reached(requests.select("request_id", F.col("start_position").alias("position")),
                    answers.filter(F.col("next_position").isNotNull()))
    chain = pages.join(answers, AT, "left")

    # Harvard declares how many records there are: its chain ends with the page that reaches that number.
    counted = chain.filter(F.col("vendor").isin(*HARVARD)).select(*AT, "records_count", "declared")
    totals = paging.running_total(counted, ["request_id"], "position", "records_count", paging.OFFSET_BUCKET, "total")
    ends = totals.filter(F.col("total") >= F.col("declared")).groupBy("request_id").agg(F.min("position").alias("end"))
    kept = chain.join(ends, "request_id", "left").filter(F.col("end").isNull() | (F.col("position") <= F.col("end")))
    return kept.select(
        "request_id", "page_index", "position", "exchange_id", F.coalesce("stored", F.lit(False)).alias("stored"),
        F.coalesce("status", F.lit(RETRYABLE)).alias("status"), F.coalesce("records_count", F.lit(0)).cast("bigint").alias("records_count"),
        F.when(F.col("end").isNull() | (F.col("position") < F.col("end")), F.col("next_position")).alias("next_position"))
