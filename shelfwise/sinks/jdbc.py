"""Writing results into the target database in batches, applied in one transaction.

Executors insert the rows in batches (``batchsize``) into a staging table,
in parallel and without touching the target. Then one transaction on the
driver applies the staged rows to the target: a snapshot replace deletes
and inserts, an upsert merges by key. Readers of the target see the old
rows or the new ones, never a mix; a failed run leaves the target as it was.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def stage(
    df: DataFrame,
    url: str,
    staging_table: str,
    options: Mapping[str, str],
    batch_size: int = 10_000,
    num_partitions: int = 8,
) -> None:
    """Insert ``df`` into a fresh staging table, ``num_partitions`` connections at once.

    ``repartition`` (not ``coalesce``) caps the connections: the plan that
    computes ``df`` keeps its own parallelism and only the insert stage is
    narrowed.
    """
    (
        df.repartition(num_partitions)
        .write.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("dbtable", staging_table)
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .mode("overwrite")
        .save()
    )


def replace_statements(target: str, staging: str, columns: Sequence[str]) -> list[str]:
    cols = ", ".join(columns)
    return [f"DELETE FROM {target}", f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging}"]


def upsert_statements(
    target: str, staging: str, columns: Sequence[str], keys: Sequence[str], dialect: str
) -> list[str]:
    """One statement that inserts new keys and overwrites every other column of matched keys."""
    cols = ", ".join(columns)
    rest = [c for c in columns if c not in keys]
    if dialect == "postgresql":
        sets = ", ".join(f"{c} = EXCLUDED.{c}" for c in rest)
        return [
            f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {sets}"
        ]
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"t.{c} = s.{c}" for c in rest)
    values = ", ".join(f"s.{c}" for c in columns)
    return [
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"
    ]


def run_in_transaction(
    spark: SparkSession, url: str, statements: Sequence[str], options: Mapping[str, str]
) -> None:
    """Run ``statements`` in one transaction on the driver; roll back on any error."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key in ("user", "password"):
        if key in options:
            props.setProperty(key, options[key])
    if "driver" in options:
        jvm.java.lang.Class.forName(options["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def replace_snapshot(
    df: DataFrame,
    url: str,
    target: str,
    options: Mapping[str, str],
    batch_size: int = 5_000,
) -> None:
    """Replace every row of ``target`` with ``df`` in one transaction."""
    staging = f"{target}_staging"
    stage(df, url, staging, options, batch_size)
    run_in_transaction(df.sparkSession, url, replace_statements(target, staging, df.columns), options)


def upsert(
    df: DataFrame,
    url: str,
    target: str,
    keys: Sequence[str],
    options: Mapping[str, str],
    dialect: str = "postgresql",
    batch_size: int = 10_000,
) -> None:
    """Upsert ``df`` into ``target`` by ``keys`` in one transaction."""
    staging = f"{target}_staging"
    stage(df, url, staging, options, batch_size)
    statements = upsert_statements(target, staging, df.columns, keys, dialect)
    run_in_transaction(df.sparkSession, url, statements, options)
