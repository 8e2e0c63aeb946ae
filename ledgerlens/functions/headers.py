"""Header harmonisation: mapping differing column titles to the three ledger roles.

Titles are compared by a key: lower case, accents removed by Unicode decomposition, and
every non-alphanumeric character dropped, so ``Registro ANS``, ``REG_ANS`` and
``Descrição`` all find their role. These helpers run on header rows only (one per
file), never on data rows.
"""

from __future__ import annotations

import csv
import unicodedata

from ..schemas import REGISTRY_COLUMNS

# Role keys: the registration column is titled one of the first two keys, the
# description column the third, and the closing balance contains the fourth.
REGISTRATION_KEYS = ("regans", "registroans")
DESCRIPTION_KEY = "descricao"
CLOSING_BALANCE_FRAGMENT = "vlsaldofinal"

# Separators tried in order when a file's dialect is not known.
SEPARATORS = (";", ",", "\t", "|")


def norm_key(name: str | None) -> str:
    """Comparison key of a header title."""
    if name is None:
        return ""
    decomposed = unicodedata.normalize("NFKD", name.lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch) and ch.isalnum())


def role_of(key: str) -> str | None:
    if key in REGISTRATION_KEYS:
        return "reg"
    if key == DESCRIPTION_KEY:
        return "desc"
    if CLOSING_BALANCE_FRAGMENT in key:
        return "val"
    return None


def assign_roles(names: list[str]) -> list[str | None]:
    """Role per field; each role goes to the first field that matches it."""
    taken: set[str] = set()
    roles: list[str | None] = []
    for name in names:
        role = role_of(norm_key(name))
        if role is not None and role not in taken:
            taken.add(role)
            roles.append(role)
        else:
            roles.append(None)
    return roles


def role_positions(names: list[str]) -> dict[str, int]:
    """0-based position of each assigned role."""
    return {role: i for i, role in enumerate(assign_roles(names)) if role is not None}


def column_places(header: list[str]) -> dict[str, int]:
    """Position of each registry column in a header; of several fields with its name the first counts."""
    known = {norm_key(name): name for name in REGISTRY_COLUMNS}
    places: dict[str, int] = {}
    for i, field in enumerate(header):
        if name := known.get(norm_key(field)):
            places.setdefault(name, i)
    return places


def split_header(line: str, sep: str) -> list[str]:
    """Fields of one header line under standard quoting (doubled quotes)."""
    rows = list(csv.reader([line], delimiter=sep, quotechar='"', doublequote=True))
    return rows[0] if rows else []


def choose_layout(header: str | None, separators: tuple[str, ...] = SEPARATORS):
    """First separator whose header fields carry all three roles: (sep, names, positions)."""
    if header is None:
        return None
    for sep in separators:
        names = split_header(header, sep)
        positions = role_positions(names)
        if len(positions) == 3:
            return sep, names, positions
    return None
