"""Copy relational tables into partitioned Parquet tables in the Spark catalog."""

from tableferry.catalog.warehouse import Target, Warehouse
from tableferry.errors import ControlError, LayoutError, LoadError, SchemaError
from tableferry.operators.configured import load_source, load_sources
from tableferry.operators.load import load
from tableferry.plans.schema import Action
from tableferry.plans.spec import Layout, Policy, Run

__all__ = [
    "Action",
    "ControlError",
    "Layout",
    "LayoutError",
    "LoadError",
    "Policy",
    "Run",
    "SchemaError",
    "Target",
    "Warehouse",
    "load",
    "load_source",
    "load_sources",
]
