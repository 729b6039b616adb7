"""Tests for fuzzy name matching. Names are randomly generated or come from the shared test tables."""

import random

import pytest

from matledger.operators import spellings
from matledger.operators.log import union_catalogs
from matledger.plans.quality.queries import apply_name_fixes, suggest_name_fixes
from matledger.schemas import CATALOG_TABLES, CELL_COLUMNS
from matledger.sources.tables import open_tables, read_table
from tests.building import make_dataframe
from tests.comparing import rows_of


def edit_distance(left: str, right: str) -> int:
    if abs(len(left) - len(right)) > 2:
        return 3
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


@pytest.fixture(params=["random", "usual"])
def names_and_catalogs(request, spark, usual_dir):
    if request.param == "usual":
        tables = open_tables(spark, usual_dir)
        return spellings.misspellings(tables["attendance_log"], tables), tables

    rng, alphabet = random.Random(5), "abAB é🥋:"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        return text

    catalogs, names = {}, []
    for kind, table in CATALOG_TABLES.items():
        catalog_names = [
            "".join(rng.choices(alphabet, k=length)) for length in range(25)
        ]
        catalogs[table] = make_dataframe(
            spark, table, [{"id": 1, "name": name} for name in catalog_names]
        )
        misspelled_names = {
            add_typos(rng.choice(catalog_names)) for _ in range(200)
        } - {"", *catalog_names}
        names += [(kind, name, rng.randint(1, 3)) for name in sorted(misspelled_names)]
    return (
        spark.createDataFrame(names, "catalog string, name string, num_cells bigint"),
        catalogs,
    )


def test_suggestions_match_brute_force_search(names_and_catalogs):
    names, catalogs = names_and_catalogs
    catalog_entries = rows_of(union_catalogs(catalogs), "catalog", "name")
    expected = []
    for kind, name, num_cells in rows_of(names):
        distance, nearest = min(
            (
                edit_distance(name.lower().strip(" "), candidate.lower().strip(" ")),
                candidate,
            )
            for candidate_kind, candidate in catalog_entries
            if candidate_kind == kind
        )
        fix = (nearest, distance) if distance <= 2 else (None, None)
        expected.append((kind, name, num_cells, *fix))
    assert rows_of(spellings.suggest_fixes(names, catalogs)) == expected


def test_variant_groups_match_connected_components(names_and_catalogs):
    names, _ = names_and_catalogs
    unvisited, expected = set(rows_of(names)), []
    while unvisited:
        component = [unvisited.pop()]
        for kind, name, _ in component:
            candidates = (row for row in unvisited if row[0] == kind)
            neighbors = {
                row
                for row in candidates
                if edit_distance(name.lower(), row[1].lower()) < 2
            }
            unvisited -= neighbors
            component.extend(neighbors)
        _, canonical_name, _ = min(
            component, key=lambda member: (-member[2], member[1])
        )
        expected += [(*member, canonical_name, len(component)) for member in component]
    assert rows_of(spellings.group_spelling_variants(names)) == sorted(expected)


def test_apply_name_fixes_changes_exactly_the_cells_with_suggestions(spark, usual_dir):
    suggestions = rows_of(
        suggest_name_fixes(spark, usual_dir), "catalog", "name", "suggestion"
    )
    fixes = {
        (kind, name): suggestion for kind, name, suggestion in suggestions if suggestion
    }
    expected = []
    for row_no, *cells in rows_of(
        read_table(spark, usual_dir, "attendance_log"), "row_no", *CELL_COLUMNS
    ):
        lookup_keys = [
            (column.rstrip("1234"), cell) for column, cell in zip(CELL_COLUMNS, cells)
        ]
        corrected = [fixes.get(key, key[1]) for key in lookup_keys]
        expected.append((row_no, *corrected, sum(key in fixes for key in lookup_keys)))
    assert fixes
    assert (
        rows_of(
            apply_name_fixes(spark, usual_dir), "row_no", *CELL_COLUMNS, "num_fixes"
        )
        == expected
    )
