"""Test setup for a stored galaxy extended with a long time series of readings."""

import pytest

from gridhouse.galaxy.facts import GENERATION
