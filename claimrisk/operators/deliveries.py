"""What changed between two deliveries of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.columns import row_identity


def delivery_changes(old: DataFrame, new: DataFrame, key: str, amount: str) -> DataFrame:
    """(key, change, rows_added, rows_removed, amount_change) for each key whose rows differ.

    Rows are equal if all columns are, where nulls equal each other and so do NaNs. Equal rows of both deliveries pair off
    one to one, so a row that is delivered once more than before counts as added. ``change`` is ``added`` or ``removed`` for
    a key that only one delivery has, else ``changed``. ``amount_change`` is the new sum of ``amount`` minus the old one.
    """
    columns = new.columns
    value = F.coalesce(F.nanvl(F.col(amount).cast("double"), F.lit(None)), F.lit(0.0)).alias("_value")
    both = old.select(*columns).withColumn("_is_new", F.lit(False)).union(new.withColumn("_is_new", F.lit(True)))
    rows = both.select(key, value, *row_identity(both.drop("_is_new")), "_is_new")
    counts = rows.groupBy(*rows.columns[:-1]).agg(
        F.count_if(~F.col("_is_new")).alias("_old"), F.count_if("_is_new").alias("_new"))
    more, value = F.col("_new") - F.col("_old"), F.col("_value")
    per_key = counts.groupBy(key).agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new"), F.sum(F.greatest(more, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-more, F.lit(0))).alias("rows_removed"), F.sum(value * more).alias("amount_change"))
    change = F.when(F.col("_old") == 0, "added").when(F.col("_new") == 0, "removed").otherwise("changed")
    return per_key.where("rows_added > 0 OR rows_removed > 0").select(
        key, change.alias("change"), "rows_added", "rows_removed", "amount_change")
