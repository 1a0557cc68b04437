"""Raw street names resolve to their canonical names.

The street names are synthetic, and the raw entries are deliberately corrupted.
"""

import random
from collections import Counter
from string import ascii_uppercase

from pyspark.sql import functions as F

from kerbstone import statements
from kerbstone.plans.hotspots import places, queries, repair
from kerbstone.plans.tickets import clean
from kerbstone.sources.tables import read_tickets
from tests.support.compare import row_multiset, run_sql
from tests.support.tables import make_df, make_ticket


def resolve_street_entries(spark, entries, *extra_tickets):
    """Map raw street names to resolved names, given one (raw name, precinct) pair per ticket."""
    tickets = [
        make_ticket(
            number,
            plate_id=f"P{number}",
            street_name=raw_name,
            violation_location=precinct,
        )
        for number, (raw_name, precinct) in enumerate(entries)
    ]
    resolved_df = repair.resolve_streets(
        clean(make_df(spark, "tickets", [*tickets, *extra_tickets]))
    )
    return dict(resolved_df.select("street_name", "resolved_street").collect())


def generate_corrupted_variants(rng, street):
    pos = rng.randrange(len(street))
    letter = rng.choice(ascii_uppercase)
    expanded_name = street.replace(" ST", " STREET").replace(" AVE", " AVENUE")
    suffix_pos = len(expanded_name) - rng.randint(1, 3)
    return [
        f" {expanded_name.title()}.",
        f"C/O {street}",
        f"{expanded_name}, REAR",
        f"{street} {'parked across the gate ' * 40}",
        street[:pos] + street[pos + 1 :],
        street[:pos] + letter + street[pos:],
        street[:pos] + letter + street[pos + 1 :],
        expanded_name[:suffix_pos] + letter + expanded_name[suffix_pos + 1 :],
    ]


def test_corrupted_entries_resolve_to_canonical_streets(spark):
    rng = random.Random(5)
    entries, expected = [], {}
    for precinct in map(str, range(1, 41)):
        street = "".join(rng.choices("BCDFGIKLMOU", k=8)) + rng.choice([" ST", " AVE"])
        variants = generate_corrupted_variants(rng, street)
        entries += [(raw_name, precinct) for raw_name in [street] * 60 + variants]
        expected |= dict.fromkeys([street, *variants], street)
    resolved = resolve_street_entries(spark, entries)
    assert all(resolved[street] == street for street in expected.values())
    assert sum(
        resolved[raw_name] == street for raw_name, street in expected.items()
    ) >= 0.98 * len(expected)


def test_distinct_streets_at_edit_distance_one_are_not_merged(spark):
    frequent_entries = [("ELM ST", "1"), ("41 AVE", "1")] * 100
    similar_entries = [("ELK ST", "1")] * 30 + [("ELY ST", "9"), ("42 AVE", "1")]
    other_county_ticket = make_ticket(-1, street_name="ELF ST", violation_county="BX")
    resolved = resolve_street_entries(
        spark, frequent_entries + similar_entries, other_county_ticket
    )
    assert all(raw_name == street for raw_name, street in resolved.items())


def test_typos_resolve_in_all_precincts_of_a_street_except_outliers(spark):
    canonical_entries = [("LONG MEADOW RD", "1")] * 70 + [("LONG MEADOW RD", "2")] * 40
    typos = [("LONG MEADQW RD", "1"), ("LNG MEADOW RD", "2")]
    outlier_entries = [("LONG MEADOW RD", "9"), ("SONG MEADOW RD", "9")]
    resolved = resolve_street_entries(
        spark, canonical_entries + typos + outlier_entries
    )
    assert {
        raw_name for raw_name, street in resolved.items() if raw_name != street
    } == dict(typos).keys()


def test_rare_similar_name_is_not_merged_if_known_cross_street(spark):
    entries = [("ELM ST", "1")] * 100 + [("ELK ST", "1"), ("ELX ST", "1")]
    resolved = resolve_street_entries(
        spark, entries, make_ticket(-1, intersecting_street="Elk Street")
    )
    assert resolved == {"ELM ST": "ELM ST", "ELK ST": "ELK ST", "ELX ST": "ELM ST"}


def test_merges_typos_of_busiest_street_and_preserves_cross_streets(spark, large_dir):
    resolved_df = queries.street_name_resolution(spark, large_dir)
    busiest_street = (
        resolved_df.orderBy(F.desc("street_tickets")).first().resolved_street
    )
    assert resolved_df.filter(
        F.levenshtein("resolved_street", F.lit(busiest_street)) == 1
    ).isEmpty()
    cross_streets_df = read_tickets(spark, large_dir).selectExpr(
        "intersecting_street AS street_name"
    )
    assert (
        resolved_df.filter("method = 'typo'")
        .join(cross_streets_df, "street_name")
        .isEmpty()
    )


def test_house_numbers_of_any_length_map_to_blocks(spark):
    house_numbers = ["7", "0099", "1043-45", "123456", "9" * 30, "N", None]
    tickets = [
        make_ticket(n, plate_id=f"P{n}", house_number=text)
        for n, text in enumerate(house_numbers)
    ]
    blocks_df = places.count_by_block(clean(make_df(spark, "tickets", tickets)))
    assert row_multiset(blocks_df, "block_start", "street_share") == Counter(
        [("0", 0.4), ("1000", 0.2), ("123400", 0.2), ("9" * 28 + "00", 0.2)]
    )


def test_each_raw_name_appears_once_and_street_totals_reconcile(spark, awkward_dir):
    rows = queries.street_name_resolution(spark, awkward_dir).collect()
    expected_counts = run_sql(
        awkward_dir, statements.load("hotspots_street")
    ).to_pylist()
    actual_counts = Counter((row.street_name, row.ticket_count) for row in rows)
    assert actual_counts == Counter(tuple(row.values()) for row in expected_counts)
    totals = Counter()
    for row in rows:
        totals[row.resolved_street] += row.ticket_count
    assert all(row.street_tickets == totals[row.resolved_street] for row in rows)
    assert {row.street_name for row in rows if row.method == "blank"} == {
        None,
        "",
        " . ",
    }
