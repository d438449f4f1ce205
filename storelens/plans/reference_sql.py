"""Reference SQL (DuckDB dialect) stating what each job returns.

Each job with a reference has ``sql/<job>.sql``: a query over the raw source
tables, visible as views named ``pos_transactions``, ``product_catalog``,
``stock_levels``, ``crm_accounts`` and ``crm_opportunities``. The silver and
gold layers the queries read are themselves SQL files in the same folder; the
loader prepends them as common table expressions.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

# Layers available to every reference query, in dependency order.
LAYERS = [
    "silver_transactions", "silver_products", "silver_inventory", "silver_accounts",
    "silver_opportunities", "dim_customer", "dim_product", "fact_inventory",
    "dim_calendar", "customer_ordinals", "transaction_hashes", "fact_sales",
]


@cache
def _text(name: str) -> str:
    return resources.files("storelens.plans").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    folder = resources.files("storelens.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n not in LAYERS or n in QUERY_LAYERS]


# Layer files that are also jobs of their own.
QUERY_LAYERS = {"fact_sales", "customer_ordinals", "dim_customer", "dim_product", "silver_transactions"}


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``."""
    body = _strip_comments(_text(name))
    layers = LAYERS[: LAYERS.index(name)] if name in LAYERS else LAYERS
    ctes = ",\n".join(f"{layer} AS (\n{_strip_comments(_text(layer))}\n)" for layer in layers)
    if name in LAYERS:
        body = f"SELECT * FROM ({body})"
    if not ctes:
        return body
    head = body[:14].upper()
    if head.startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {ctes},\n{body[14:].lstrip()}"
    if head.startswith("WITH"):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
