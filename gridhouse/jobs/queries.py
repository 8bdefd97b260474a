"""Run complete load plans, on a scratch warehouse by default, and report the results."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.literals import literal
from gridhouse.galaxy import facts
from gridhouse.galaxy import loader as galaxy_loader
from gridhouse.galaxy.loader import load_galaxy
from gridhouse.galaxy.tables import GALAXY_TABLES
from gridhouse.operators.relational import union_by_name
from gridhouse.plans.audit import AuditTable
from gridhouse.sources.landing import Landing
from gridhouse.sources.tables import ALL_TABLES
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault import loader as vault_loader
from gridhouse.vault.loader import load_vault
