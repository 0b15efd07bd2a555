"""Input schemas, readers and partitioned table storage."""

from dimcraft.sources.raw import SCHEMAS, read_raw
from dimcraft.sources.tables import PartitionedTable, work_dir, new_run_dir

__all__ = ["SCHEMAS", "read_raw", "PartitionedTable", "work_dir", "new_run_dir"]
