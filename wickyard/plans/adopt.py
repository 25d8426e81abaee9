"""Migrate a legacy fact table whose natural key was never enforced."""

from pyspark.sql import DataFrame, SparkSession

from wickyard.operators.keys import get_max_key
from wickyard.sources.store import TableStore, open_store
from wickyard.sources.tables import read_table
from wickyard.warehouse.integrity import repeated_keys, require_no_violations
from wickyard.warehouse.legacy import purge_duplicates
from wickyard.warehouse.load import LAST_CANDLE_ID, create_missing_tables
from wickyard.warehouse.star import FACT_CANDLE

_LEGACY_MIGRATION_MARKER = "legacy_facts_adopted"


def migrate_legacy_facts(store: TableStore, legacy_df: DataFrame) -> bool:
    """Deduplicate the legacy rows and publish them to the fact table. Returns False if already migrated.

    Existing rows are preserved. If one of them shares an id or a natural key with a legacy row,
    `IntegrityError` is raised and nothing is published.
    """
    if store.notes.get(_LEGACY_MIGRATION_MARKER):
        return False
    create_missing_tables(store)
    store.append(FACT_CANDLE, purge_duplicates(legacy_df))
    require_no_violations(
        repeated_keys=repeated_keys({FACT_CANDLE.name: store.read(FACT_CANDLE)})
    )
    store.notes[LAST_CANDLE_ID] = max(
        store.notes[LAST_CANDLE_ID], get_max_key(legacy_df, "candle_id")
    )
    store.notes[_LEGACY_MIGRATION_MARKER] = True
    store.publish()
    return True


def job_adopt_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a one-time migration that deduplicates a legacy fact table so its natural key can be enforced.

    Returns the published fact table.
    """
    store = open_store(spark, output_dir, "warehouse")
    migrate_legacy_facts(store, read_table(spark, data_dir, "legacy_candles"))
    return store.read(FACT_CANDLE)
