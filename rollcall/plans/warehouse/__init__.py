"""Jobs that maintain the warehouse tables: source snapshot, compacted log, daily fact and role history."""

from rollcall.plans.warehouse.compaction import activity_compaction
from rollcall.plans.warehouse.extract import source_extract
from rollcall.plans.warehouse.fact_merge import fact_incremental_merge
from rollcall.plans.warehouse.purge import deleted_member_purge
from rollcall.plans.warehouse.role_spans import role_history

__all__ = [
    "activity_compaction",
    "deleted_member_purge",
    "fact_incremental_merge",
    "role_history",
    "source_extract",
]
