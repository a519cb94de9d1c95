"""Payment mix and surcharge revenue reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from farehouse.functions.money import cents_to_amount, to_cents
from farehouse.functions.times import aggregate_by_pickup_month
from farehouse.schemas import APP_PAYMENT, CARD_PAYMENT, CASH_PAYMENT, SURCHARGES

PAYMENT_COLUMNS = {
    "app_trips": APP_PAYMENT,
    "card_trips": CARD_PAYMENT,
    "cash_trips": CASH_PAYMENT,
}


def payment_mix(trips: DataFrame) -> DataFrame:
    """Compute trip counts by payment type and the card tip rate per pickup month and vendor."""
    known_codes = ", ".join(map(str, PAYMENT_COLUMNS.values()))
    card_tip_filter = f"FILTER (WHERE payment_type = {CARD_PAYMENT} AND fare_amount > 0 AND tip_amount >= 0)"
    return aggregate_by_pickup_month(
        trips,
        "vendorid",
        **{
            name: expr(f"count_if(payment_type = {code})")
            for name, code in PAYMENT_COLUMNS.items()
        },
        other_trips=expr(f"count_if((payment_type IN ({known_codes})) IS NOT TRUE)"),
        card_tip_rate=expr(
            f"sum(tip_amount) {card_tip_filter} / sum(fare_amount) {card_tip_filter}"
        ),
    )


def surcharge_revenue(trips: DataFrame) -> DataFrame:
    """Compute collected and refunded amounts per pickup month and surcharge.

    All surcharges are aggregated in one pass, and only the monthly totals are unpivoted.
    """
    trips_with_cents = trips.withColumns(
        {f"{name}_hundredths": to_cents(name) for name in SURCHARGES}
    )
    surcharge_metrics = [
        struct(
            lit(name).alias("charge_name"),
            expr(f"count_if({name} > 0)").alias("charged_trips"),
            expr(f"count_if({name} IS NULL)").alias("missing_trips"),
            cents_to_amount(expr(f"sum(greatest({name}_hundredths, 0))")).alias(
                "collected_amount"
            ),
            cents_to_amount(expr(f"-sum(least({name}_hundredths, 0))")).alias(
                "refunded_amount"
            ),
        )
        for name in SURCHARGES
    ]
    return aggregate_by_pickup_month(
        trips_with_cents, figures=array(*surcharge_metrics)
    ).select("year_month", inline("figures"))
