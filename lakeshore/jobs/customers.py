"""Customer master jobs: apply the change feed, keep version history, and link
customer ids that share an email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.jobs.silver import CLEAN_ORDERS_SILVER_SQL, order_feed, silver_orders
from lakeshore.operators.asof import join_valid_at
from lakeshore.operators.merge import valid_changes
from lakeshore.plans.erasure import PERSONAL_COLUMNS, deleted_customers, write_erased
from lakeshore.plans.history import CustomerHistory, CustomerMaster
from lakeshore.plans.orders import clean_orders
from lakeshore.schema import CUSTOMER_ATTRIBUTES
from lakeshore.session import job_output
from lakeshore.sources.tables import read_table


def shoppers_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer master snapshot with an empty ``updated_at``."""
    return read_table(spark, data_dir, "shoppers").select(
        "customer_id", *CUSTOMER_ATTRIBUTES, "signed_up_at",
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )


def applicable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes with a known operation, one row per change position, quarantining the rest."""
    changes, unknown = valid_changes(read_table(spark, data_dir, "shopper_updates"))
    unknown.write.mode("overwrite").parquet(job_output(spark, data_dir, "customers", "quarantine"))
    return changes


def upsert_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer master after the whole change feed: inserts, updates and deletes.

    The master is a stored table under customers/current.  A run applies the changes that it doesn't
    have yet, so a rerun gives the same master.
    """
    master = CustomerMaster(job_output(spark, data_dir, "customers", "current"))
    merged = master.merge(shoppers_master(spark, data_dir), applicable_changes(spark, data_dir))
    return merged.where("NOT deleted").drop("deleted")


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders without the personal data of customers who were deleted and didn't come back.

    The orders are cleaned straight into the erased table, so the run leaves no copy that still names them.
    """
    changes, _ = valid_changes(read_table(spark, data_dir, "shopper_updates"))
    gone = deleted_customers(changes, upsert_customer_master(spark, data_dir))
    return write_erased(clean_orders(order_feed(spark, data_dir)), gone, job_output(spark, data_dir, "erased"))


def customer_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer, merged from the snapshot and the change feed.

    Only changes not applied by an earlier run are merged, and only the
    customers they touch are recomputed; a rerun with nothing new gives the
    same history.
    """
    snapshot = read_table(spark, data_dir, "shoppers").select("customer_id", *CUSTOMER_ATTRIBUTES, "signed_up_at")
    history = CustomerHistory(job_output(spark, data_dir, "customers", "scd2"))
    return history.merge(snapshot, applicable_changes(spark, data_dir))


def order_customer_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver order with the customer record that was valid when it was placed.

    Orders carry a copy of the customer as the shop knew it, often with typing errors;
    the record comes from the version history instead.
    """
    orders = silver_orders(spark, data_dir).select("order_id", "order_date", "customer_id")
    history = customer_scd2_history(spark, data_dir)
    return join_valid_at(
        orders, history, "customer_id", "order_date", "valid_from", "valid_to", "version", ["version", *CUSTOMER_ATTRIBUTES]
    )


_CHANGES_SQL = """
ch AS (
    SELECT change_seq, customer_id, upper(op) AS op, changed_at,
        customer_name, customer_email, customer_city, customer_state
    FROM (SELECT *, row_number() OVER (PARTITION BY change_seq ORDER BY landed_at) AS copy FROM shopper_updates)
    WHERE copy = 1 AND upper(op) IN ('I', 'U', 'D')
)"""

#: The master after the change feed (DuckDB).
UPSERT_CUSTOMER_MASTER_SQL = f"""
WITH {_CHANGES_SQL},
lastc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) AS rn FROM ch)
    WHERE rn = 1
),
lastd AS (SELECT customer_id, max(change_seq) AS d FROM ch WHERE op = 'D' GROUP BY customer_id),
created AS (
    SELECT c.customer_id, arg_min(c.changed_at, c.change_seq) AS created_at
    FROM ch c LEFT JOIN lastd l ON c.customer_id = l.customer_id
    WHERE c.op <> 'D' AND (l.d IS NULL OR c.change_seq > l.d)
    GROUP BY c.customer_id
)
SELECT coalesce(s.customer_id, lc.customer_id) AS customer_id,
    CASE WHEN lc.customer_id IS NULL THEN s.customer_name ELSE lc.customer_name END AS customer_name,
    CASE WHEN lc.customer_id IS NULL THEN s.customer_email ELSE lc.customer_email END AS customer_email,
    CASE WHEN lc.customer_id IS NULL THEN s.customer_city ELSE lc.customer_city END AS customer_city,
    CASE WHEN lc.customer_id IS NULL THEN s.customer_state ELSE lc.customer_state END AS customer_state,
    CASE WHEN lc.customer_id IS NULL THEN s.signed_up_at
         WHEN s.customer_id IS NOT NULL AND ld.d IS NULL THEN s.signed_up_at
         ELSE cr.created_at END AS signed_up_at,
    lc.changed_at AS updated_at
FROM shoppers s
FULL OUTER JOIN lastc lc ON s.customer_id = lc.customer_id
LEFT JOIN lastd ld ON ld.customer_id = coalesce(s.customer_id, lc.customer_id)
LEFT JOIN created cr ON cr.customer_id = coalesce(s.customer_id, lc.customer_id)
WHERE lc.op IS NULL OR lc.op <> 'D'
"""

#: Version history of every customer (DuckDB).
CUSTOMER_SCD2_HISTORY_SQL = f"""
WITH {_CHANGES_SQL},
ev AS (
    SELECT customer_id, customer_name, customer_email, customer_city, customer_state,
        'I' AS op, signed_up_at AS ts, 0 AS rnk, NULL::BIGINT AS seq FROM shoppers
    UNION ALL
    SELECT customer_id, customer_name, customer_email, customer_city, customer_state,
        op, changed_at, 1, change_seq FROM ch
),
pos AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rnk, seq) AS p FROM ev),
st AS (
    SELECT *,
        max(CASE WHEN op = 'D' THEN p END) OVER w AS last_d,
        max(CASE WHEN op <> 'D' THEN p END) OVER w AS last_u
    FROM pos
    WINDOW w AS (PARTITION BY customer_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
img AS (
    SELECT st.*, u.customer_name AS u_name, u.customer_email AS u_email, u.customer_city AS u_city,
        u.customer_state AS u_state,
        (st.last_u IS NOT NULL AND (st.last_d IS NULL OR st.last_u > st.last_d)) AS open_before
    FROM st LEFT JOIN pos u ON u.customer_id = st.customer_id AND u.p = st.last_u
),
b AS (
    SELECT *,
        (op <> 'D' AND (NOT open_before OR NOT (
            u_name IS NOT DISTINCT FROM customer_name AND u_email IS NOT DISTINCT FROM customer_email
            AND u_city IS NOT DISTINCT FROM customer_city AND u_state IS NOT DISTINCT FROM customer_state))) AS opens,
        (op = 'D' AND open_before) AS closes
    FROM img
),
v AS (
    SELECT *, lead(ts) OVER (PARTITION BY customer_id ORDER BY p) AS valid_to
    FROM b WHERE opens OR closes
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY p))::INTEGER AS version,
    customer_name, customer_email, customer_city, customer_state, ts AS valid_from, valid_to,
    valid_to IS NULL AS is_current
FROM v WHERE opens
"""

#: Silver orders with the customer version valid at their time (DuckDB).
ORDER_CUSTOMER_ASOF_SQL = f"""
WITH o AS (SELECT row_number() OVER () AS n, order_id, order_date, customer_id FROM ({CLEAN_ORDERS_SILVER_SQL})),
h AS (SELECT * FROM ({CUSTOMER_SCD2_HISTORY_SQL}))
SELECT o.order_id, o.order_date, o.customer_id, h.version, h.customer_name, h.customer_email, h.customer_city, h.customer_state
FROM o LEFT JOIN h ON h.customer_id = o.customer_id AND h.valid_from <= o.order_date
    AND (h.valid_to IS NULL OR h.valid_to > o.order_date)
QUALIFY row_number() OVER (PARTITION BY o.n ORDER BY h.version DESC) = 1
"""

_ERASED = ", ".join(f"CASE WHEN gone.customer_id IS NULL THEN o.{c} END AS {c}" for c in PERSONAL_COLUMNS)

#: Silver orders without the personal data of deleted customers (DuckDB).
ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH gone AS (
    SELECT DISTINCT customer_id FROM shopper_updates
    WHERE upper(op) = 'D' AND customer_id NOT IN (SELECT customer_id FROM ({UPSERT_CUSTOMER_MASTER_SQL}) WHERE customer_id IS NOT NULL)
)
SELECT o.* REPLACE ({_ERASED}), gone.customer_id IS NOT NULL AS erased
FROM ({CLEAN_ORDERS_SILVER_SQL}) o LEFT JOIN gone ON gone.customer_id = o.customer_id
"""
