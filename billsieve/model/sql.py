"""DuckDB SQL equivalents of the scaling jobs."""

from billsieve.model.scaling import NUMERIC_FEATURES


def _stddev_sql(name: str) -> str:
    return f"CASE WHEN min({name}) = max({name}) THEN 0 ELSE stddev_pop({name}) END"


def _scale_sql(name: str) -> str:
    return f"CASE WHEN min({name}) = max({name}) THEN 1 ELSE stddev_pop({name}) END"


SCALER_STATISTICS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS feature, count(*) AS row_count, avg({name}) AS mean, {_stddev_sql(name)} AS std,
        {_scale_sql(name)} AS scale FROM training_lines"""
    for name in NUMERIC_FEATURES
)

_STANDARDISED = ",\n".join(
    f"""(coalesce(line.{name}, 0) - (SELECT avg({name}) FROM training_lines))
        / (SELECT {_scale_sql(name)} FROM training_lines) AS z_{name}"""
    for name in NUMERIC_FEATURES
)

SCALED_LEDGER_FEATURES = f"""
SELECT line_item_id, {_STANDARDISED}
FROM (SELECT * FROM ledger_lines JOIN ledger_invoices USING (invoice_id)) line
"""
