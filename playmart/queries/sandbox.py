"""Sandbox warehouse that isolates writes made by the built-in jobs."""

from playmart.sources.dataset import Dataset
from playmart.sources.scratch import scratch_path
from playmart.warehouse import Warehouse

BATCH_ID = "batch-1"


def sandbox(dataset: Dataset, *table_names: str) -> Warehouse:
    """Create a warehouse in the scratch directory with copies of only the given tables."""
    warehouse = Warehouse(dataset.spark, scratch_path(dataset.spark, "warehouse"))
    if table_names:
        warehouse.import_tables(**{name: dataset[name] for name in table_names})
    return warehouse
