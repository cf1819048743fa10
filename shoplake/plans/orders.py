"""What happens to orders: abandoned carts, reconciliation, history and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake import DEFAULT_AS_OF
from shoplake.functions.columns import as_of_lit


def cart_additions(events: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """The add-to-cart events of the ``days`` before ``as_of``, each once, with their product.

    product_id is NULL where the metadata isn't a JSON object with a whole number of that name.
    """
    ts = F.col("event_ts")
    # Read as the only element of a list, so that text after the object makes it unreadable.
    read = F.from_json(F.concat(F.lit("["), F.col("metadata"), F.lit("]")),
                       "array<struct<product_id BIGINT>>", {"allowSingleQuotes": "false"})
    product = F.when(F.col("metadata").rlike(r"^\s*\{") & (F.size(read) == 1), F.get(read, 0)["product_id"])
    return (events.where((F.col("event_type") == "add_to_cart") & F.col("customer_id").isNotNull()
                         & (ts > as_of_lit(as_of) - F.make_dt_interval(F.lit(days)))
                         & (ts <= as_of_lit(as_of)))
            .select("event_id", "customer_id", "event_ts", "metadata", product.alias("product_id"))
            .dropDuplicates(["event_id"]))


def abandoned_carts(additions: DataFrame, orders: DataFrame, items: DataFrame,
                    as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Products that a customer put in the cart and hasn't ordered since.

    Only orders as recent as the additions can matter, so older ones aren't read.
    """
    carts = (additions.where(F.col("product_id").isNotNull()).groupBy("customer_id", "product_id")
             .agg(F.count(F.lit(1)).alias("additions"), F.max("event_ts").alias("last_added_at")))
    recent = orders.where(
        (F.col("order_date") > as_of_lit(as_of) - F.make_dt_interval(F.lit(days)))
        & (F.col("order_date") <= as_of_lit(as_of))).select("order_id", "customer_id", "order_date")
    ordered = (items.select("order_id", "product_id").join(recent, "order_id")
               .groupBy("customer_id", "product_id").agg(F.max("order_date").alias("ordered_at")))
    return (carts.join(ordered, ["customer_id", "product_id"], "left")
            .where(F.col("ordered_at").isNull() | (F.col("ordered_at") < F.col("last_added_at")))
            .drop("ordered_at"))


def order_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame,
                         shipments: DataFrame) -> DataFrame:
    """Each order with the sums of its lines and captured payments, and what is wrong with it.

    Lines, payments and shipments are reduced to one row per order before they are joined.
    """
    lines = items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("lines"))
    paid = (payments.where("payment_status = 'captured'").groupBy("order_id")
            .agg(F.sum("amount").alias("captured")))
    arrived = shipments.where("shipment_status = 'delivered'").select(
        "order_id", F.lit(True).alias("arrived")).distinct()
    rows = (orders.join(lines, "order_id", "left").join(paid, "order_id", "left")
            .join(arrived, "order_id", "left")
            .select("order_id", F.col("status").alias("order_status"), "total_amount",
                    F.coalesce("lines", F.lit(0)).cast("decimal(31,2)").alias("lines_amount"),
                    F.coalesce("captured", F.lit(0)).cast("decimal(20,2)").alias("captured_amount"),
                    F.coalesce("arrived", F.lit(False)).alias("delivered")))
    difference = (F.col("total_amount") - F.col("captured_amount")).cast("decimal(21,2)")
    finding = (F.when(F.col("total_amount").isNull(), "unknown")
               .when(F.col("difference") < 0, "overpaid")
               .when((F.col("order_status") == "completed") & (F.col("difference") > 0), "unpaid")
               .otherwise("ok"))
    return rows.withColumn("difference", difference).select(
        "order_id", "order_status", "total_amount", "lines_amount", "captured_amount", "difference",
        "delivered", finding.alias("finding"))


def without_order(records: DataFrame, orders: DataFrame) -> DataFrame:
    """The records whose order_id is NULL or unknown."""
    return records.join(orders.select("order_id"), "order_id", "left_anti").select(*records.columns)


def order_history(orders: DataFrame, changes: DataFrame, snapshot_at=DEFAULT_AS_OF) -> DataFrame:
    """Every version of every order, with the time from and to which it was valid.

    The synced row is an order's first version; each change but a deletion starts another. Changes
    follow each other by change_id, whatever their order of arrival; replayed ones count once.
    """
    columns = ["order_id", "customer_id", "order_date", "status", "total_amount"]
    synced = orders.select(*columns, F.lit(None).cast("long").alias("change_id"),
                           F.lit("s").alias("op"), as_of_lit(snapshot_at).alias("valid_from"))
    changed = changes.dropDuplicates(["change_id"]).select(
        *columns, "change_id", "op", F.col("changed_at").alias("valid_from"))
    in_turn = Window.partitionBy("order_id").orderBy(F.col("change_id").asc_nulls_first())
    stays = F.col("op") != "d"
    return (synced.unionByName(changed)
            .select("*", F.lead("valid_from").over(in_turn).alias("valid_to"),
                    F.count_if(stays).over(in_turn).cast("int").alias("version"))
            .where(stays)
            .select("order_id", "version", *columns[1:], "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def bought_together(items: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` others that are most often in the same order.

    Each pair is counted once, from its smaller product, and then stands for both directions.
    """
    lines = items.where("order_id is not null and product_id is not null").select(
        "order_id", "product_id").distinct()
    other = lines.withColumnRenamed("product_id", "other_product_id")
    pairs = (lines.join(other, "order_id").where("product_id < other_product_id")
             .groupBy("product_id", "other_product_id")
             .agg(F.count(F.lit(1)).alias("orders_together")))
    both = F.explode(F.array(
        F.struct("product_id", "other_product_id"),
        F.struct(F.col("other_product_id").alias("product_id"),
                 F.col("product_id").alias("other_product_id"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    top = (pairs.select(both.alias("pair"), "orders_together").select("pair.*", "orders_together")
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    sold = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return top.join(sold, "product_id").select(
        "product_id", "rank", "other_product_id", "orders_together",
        (F.col("orders_together") / F.col("orders")).alias("share"))
