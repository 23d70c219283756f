"""Table contracts: the headers, types, keys and data quality rules used by every job."""

from tillhouse.contracts.documents import load_contracts, parse_contracts
from tillhouse.contracts.model import EMAIL, LINEAGE, PHONE, Field, TableContract

__all__ = [
    "EMAIL",
    "LINEAGE",
    "PHONE",
    "Field",
    "TableContract",
    "load_contracts",
    "parse_contracts",
]
