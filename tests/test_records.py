"""CRM record consolidation: name cleaning, caps, snapshots and flattening."""

import json
import os

import pytest

from sextant.functions.text import normalize_name
from sextant.sources.tables import read_json_array


def test_name_rules():
    assert normalize_name("metadata.from.firstName") == "metadata_from_firstname"
    assert normalize_name("person_properties.Região") == "pp_regiao"
    assert normalize_name("P&D") == "p_d"
