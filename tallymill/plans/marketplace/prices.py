"""Product prices, rolled up from SKU readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import DateRange
from tallymill.functions.numeric import MONEY, mean_money
from tallymill.operators.mutations import update_from
from tallymill.plans.marketplace.skus import PAID_PRICE, PRODUCT_DAY_KEY

MEAN_PRICES = {
    f"avg_{name}": name
    for name in ("price", "discounted_price", "promotion_price", PAID_PRICE)
}
WEIGHTED_PRICE = f"weighted_{PAID_PRICE}"
STORED_PRICES = [*MEAN_PRICES, WEIGHTED_PRICE]


def weighted_price() -> Column:
    """Return the exact sum of paid price times SKU weight. The weights are not normalised."""
    return F.sum(F.col(PAID_PRICE) * F.col("adjusted_ratio"))


def product_prices(readings: DataFrame) -> DataFrame:
    """Compute the four mean prices and the weighted price per product and day, to four decimal places."""
    return readings.groupBy(PRODUCT_DAY_KEY).agg(
        *(
            mean_money(price_column).alias(name)
            for name, price_column in MEAN_PRICES.items()
        ),
        weighted_price().cast(MONEY).alias(WEIGHTED_PRICE),
    )


def refresh_prices(
    snapshots: DataFrame, prices: DataFrame, days: DateRange
) -> DataFrame:
    """Overwrite the stored prices of snapshots within ``days`` that have a matching row in ``prices``."""
    return update_from(
        snapshots,
        prices,
        PRODUCT_DAY_KEY,
        STORED_PRICES,
        where=days.covers("extraction_date"),
    )
