"""Maintain a product catalog on Spark from brand, category and product command logs."""

from shelflog.model import BRAND, CATEGORY, ENTITIES, PRODUCT, Entity
from shelflog.operators.audit import audit_commands
from shelflog.operators.changelog import live_rows
from shelflog.operators.service import apply_commands
from shelflog.settings import build_session

__all__ = [
    "BRAND",
    "CATEGORY",
    "ENTITIES",
    "PRODUCT",
    "Entity",
    "apply_commands",
    "audit_commands",
    "build_session",
    "live_rows",
]
