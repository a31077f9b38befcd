"""Column names shared by the history operators, all overridable by callers."""

from __future__ import annotations

from dataclasses import dataclass

# Business key and tracked attributes of the employee history.
EMPLOYEE_KEYS = ("emp_id",)
EMPLOYEE_TRACKED = ("first_name", "last_name", "address", "phone_number", "is_contractor")


@dataclass(frozen=True)
class HistoryLayout:
    """Names of the key, tracked and bookkeeping columns of a history table."""

    keys: tuple[str, ...] = EMPLOYEE_KEYS
    tracked: tuple[str, ...] = EMPLOYEE_TRACKED
    row_hash: str = "row_hash"
    start_date: str = "start_date"
    end_date: str = "end_date"
    is_current: str = "is_current"
    delete_flag: str = "delete_flag"
    order_by: str = "extracted_at"
    snapshot_date: str = "snapshot_date"
    compare: str = "hash"

    @property
    def values(self) -> list[str]:
        """Key and tracked columns: the business content of a version."""
        return [*self.keys, *self.tracked]

    @property
    def image(self) -> list[str]:
        """Columns of a change image: content, fingerprint and delete flag."""
        return [*self.values, self.row_hash, self.delete_flag]

    @property
    def history(self) -> list[str]:
        """Columns of a history row, in table order."""
        return [
            *self.values,
            self.row_hash,
            self.start_date,
            self.end_date,
            self.is_current,
            self.delete_flag,
        ]

    @property
    def fingerprinted(self) -> list[str]:
        """Columns hashed into the fingerprint, in order."""
        return self.values


EMPLOYEES = HistoryLayout()


# Schema of raw employee snapshot records as extracted.
EMPLOYEE_RECORD_SCHEMA = (
    "snapshot_date date, emp_id bigint, first_name string, last_name string, address string, "
    "phone_number string, is_contractor boolean, dept_code string, extracted_at timestamp_ntz, "
    "source_file string"
)

# Schema of the employee history table.
EMPLOYEE_HISTORY_SCHEMA = (
    "emp_id bigint, first_name string, last_name string, address string, phone_number string, "
    "is_contractor boolean, row_hash string, start_date date, end_date date, is_current boolean, "
    "delete_flag boolean"
)
