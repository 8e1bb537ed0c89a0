"""The dealership's four datasets: their fields, warehouse types and constraints.

Field order is the order of the delivered files. NUMBER(p) columns become ints;
text columns keep their value and are bounded by their declared width.
"""

from __future__ import annotations

from dataclasses import replace

from forecourt.spec import ColumnSpec, TableSpec

#: Registration fields, in file order: plate, brand, model, power, length class,
#: seats, doors, colour, used flag (TRUE/FALSE) and price.
REGISTRATION_FIELDS = [
    "immatriculation",
    "marque",
    "nom",
    "puissance",
    "longueur",
    "nb_places",
    "nb_portes",
    "couleur",
    "occasion",
    "prix",
]

#: Client fields, in file order (the key is generated, not delivered).
CLIENT_FIELDS = [
    "age",
    "sexe",
    "taux",
    "situation_familiale",
    "nb_enfants_a_charge",
    "deuxieme_voiture",
    "immatriculation",
]

#: Catalogue attributes after the id.
CATALOGUE_FIELDS = REGISTRATION_FIELDS[1:]

#: Keys that identify a catalogue entry a registration was sold from.
VEHICLE_MATCH = ["marque", "nom", "couleur", "occasion"]

#: The warehouse view of registrations: text at most 12 characters, NUMBER(8) power
#: and price, NUMBER(3) seats and doors.
REGISTRATION_VIEW = TableSpec(
    "registrations",
    (
        ColumnSpec("immatriculation", width=12),
        ColumnSpec("marque", width=12),
        ColumnSpec("nom", width=12),
        ColumnSpec("puissance", precision=8),
        ColumnSpec("longueur", width=12),
        ColumnSpec("nb_places", precision=3),
        ColumnSpec("nb_portes", precision=3),
        ColumnSpec("couleur", width=12),
        ColumnSpec("occasion", width=12),
        ColumnSpec("prix", precision=8),
    ),
)

#: The warehouse view of the catalogue: the id as text of at most 12 characters,
#: then the registration attributes with the same types.
CATALOGUE_VIEW = TableSpec(
    "catalogue",
    (ColumnSpec("catalogue_id", width=12),) + REGISTRATION_VIEW.columns[1:],
    key="catalogue_id",
)

#: The constrained catalogue table: every column NOT NULL, the id as primary key.
CATALOGUE = TableSpec(
    "catalogue",
    (
        ColumnSpec("catalogue_id", precision=5, nullable=False),
        ColumnSpec("marque", width=50, nullable=False),
        ColumnSpec("nom", width=500, nullable=False),
        ColumnSpec("puissance", precision=4, nullable=False),
        ColumnSpec("longueur", width=500, nullable=False),
        ColumnSpec("nb_places", precision=4, nullable=False),
        ColumnSpec("nb_portes", precision=4, nullable=False),
        ColumnSpec("couleur", width=50, nullable=False),
        ColumnSpec("occasion", width=50, nullable=False),
        ColumnSpec("prix", precision=8, nullable=False),
    ),
    key="catalogue_id",
)

#: The warehouse view of the keyed client table.
CLIENT_VIEW = TableSpec(
    "clients",
    (
        ColumnSpec("age", precision=5),
        ColumnSpec("sexe", width=10),
        ColumnSpec("taux", precision=8),
        ColumnSpec("situation_familiale", width=20),
        ColumnSpec("nb_enfants_a_charge", precision=5),
        ColumnSpec("deuxieme_voiture", width=5),
        ColumnSpec("immatriculation", width=10),
    ),
)

#: The constrained marketing table: every column NOT NULL, age between 18 and 74,
#: sex F or M, and the prospect id as primary key. Labels are the feed's spelling.
MARKETING = TableSpec(
    "marketing",
    (
        ColumnSpec("marketing_id", precision=5, nullable=False, label="marketingId"),
        ColumnSpec("age", precision=4, nullable=False, lo=18, hi=74, label="age"),
        ColumnSpec("sexe", width=50, nullable=False, domain=("F", "M"), label="sexe"),
        ColumnSpec("taux", precision=4, nullable=False, label="taux"),
        ColumnSpec("situation_familiale", width=50, nullable=False, label="situationFamiliale"),
        ColumnSpec("nb_enfants_a_charge", precision=4, nullable=False, label="nbEnfantsAcharge"),
        ColumnSpec("deuxieme_voiture", width=50, nullable=False, label="deuxiemeVoiture"),
    ),
    key="marketing_id",
)

#: The marketing table for files without ids: the load numbers the prospects.
MARKETING_WITHOUT_IDS = replace(MARKETING, columns=(ColumnSpec("marketing_id", generated=True), *MARKETING.columns[1:]))

#: Outcomes of a marketing load, in check order.
MARKETING_OUTCOMES = ["accepted", "arity", "not_null", "type", "width", "range", "domain", "duplicate_key"]

#: Names of the landed line feeds and of the tables holding them.
FEEDS = {
    "registrations": "registration_lines",
    "clients": "client_lines",
    "prospects": "prospect_lines",
}


def table_path(base: str, table: str) -> str:
    """Path of one of the dataset's Parquet tables under a base folder."""
    return f"{base.rstrip('/')}/{table}.parquet"
