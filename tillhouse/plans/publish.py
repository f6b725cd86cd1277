"""Publish orders to the message log as sale events."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tillhouse.operators.lookups import price_orders
from tillhouse.operators.messages import encode_messages, order_id, published_orders
from tillhouse.operators.offsets import offset_ranges
from tillhouse.plans.verification import VerificationError
from tillhouse.session import materialize
from tillhouse.sources.message_log import MessageLog

logger = logging.getLogger(__name__)


def _scan_published_orders(log: MessageLog, orders: DataFrame) -> DataFrame:
    """Scan the log once for IDs within the range of `orders` and each partition's max offset."""
    min_id, max_id = orders.agg(F.min("commande_id"), F.max("commande_id")).first()
    id_in_range = when(order_id().between(min_id, max_id), order_id()).alias(
        "commande_id"
    )
    published_df = (
        log.read()
        .groupBy("partition", id_in_range)
        .agg(F.max("offset").alias("offset"))
    )
    return materialize(published_df, "published")


def publish_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, log: MessageLog
) -> int:
    """Price the orders with a known customer and product, and publish one message for each.

    Publishing is idempotent: each message carries its order ID in a header, so a retry sends only
    the orders missing from the log, even after a partial publish. Returns the number of new
    messages after verifying that they can all be read back.
    """
    used_offsets = {}
    if log.exists():
        published_df = _scan_published_orders(log, orders)
        used_offsets = {
            p: range(span.stop) for p, span in offset_ranges(published_df).items()
        }
        orders = orders.join(published_df, "commande_id", "left_anti")
    sent_count = log.publish(
        encode_messages(price_orders(orders, customers, products)), used_offsets
    )

    read_count = published_orders(log.read_after(used_offsets)).count()
    if read_count < sent_count:
        raise VerificationError(
            f"only {read_count} of {sent_count} new messages can be read back"
        )
    logger.info("published %s messages", sent_count)
    return sent_count
