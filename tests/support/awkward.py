"""Generators for small input tables with data skew, duplicates and edge-case values.

All data is synthetic, and much of it is deliberately malformed. One plate, one street and one
officer are hot keys, each covering about a third of the rows, and one row is duplicated hundreds of
times. Values are sampled from small pools so that ties, near matches and boundary values all occur.
"""

import random
from datetime import date, datetime, timedelta

from tests.support.tables import HEADER_LINE, csv_line

# Column name -> (hot value, typical values, edge-case values).
_VALUE_POOLS = {
    "plate_id": (
        "FLEET01",
        [f"CAR{number:03}" for number in range(0, 400, 7)]
        + ["CAR07", "CAR0007", "FLEET1"],
        [
            None,
            "BLANKPLATE",
            "blankplate",
            "",
            " ",
            "N/A",
            "CAR00😀",
            "CAR00\uffee",
            "car007",
        ],
    ),
    "street_name": (
        "ELM ST",
        [
            "OAK AVE",
            "W FIR RD",
            "ASH PL",
            *(f"{number} AVE" for number in range(1, 11)),
        ],
        [
            None,
            "",
            " . ",
            "Elm Street",
            "elm  st.",
            'THE "OLD", RD',
            "C:\\YARD",
            "Große Road",
        ],
    ),
    "intersecting_street": (
        None,
        ["ELM ST", "OAK AVE", "3 AVE", "YEW ST"],
        ["", "oak ave"],
    ),
    "violation_code": ("21", ["9", "10", "14", "38"], [None, "0", "021", ""]),
    "registration_state": ("ZA", ["ZA", "ZB"], [None, "99"]),
    "plate_type": ("PAS", ["COM", "PAS"], [None, "999", ""]),
    "vehicle_make": ("VORAN", ["VORAN", "ELDRO"], [None, "VOR"]),
    "vehicle_body_type": ("SUBN", ["VAN", "4DSD"], [None]),
    "issuing_agency": ("T", ["P", "S", "1"], [None, "8", "t", "T ", ""]),
    "issuer_code": ("100", ["101", "102", "103"], [None, "0", "00"]),
    "violation_county": (
        "NY",
        ["K", "KINGS", "Q", "BX", "NYC"],
        [None, "ny", "BROOKLYN", "K "],
    ),
    "violation_location": ("14", ["0014", "19", "114"], [None, "0", " 19", ""]),
    "house_number": (
        "120",
        ["7", "157-17", "199", "1043"],
        [None, "N", "", "12A", "9" * 25],
    ),
    "vehicle_year": ("2015", ["2008", "2021"], ["0", "2069"]),
    "violation_description": (
        None,
        ["Left in crossing"],
        ["   ", "note " * 900, "😀" * 3],
    ),
}
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2024-01-31",
        "1/5/2024",
        "02/30/2024",
        "02/29/2023",
        "01/31/2024 ",
        "01/01/0000",
    ),
    *(
        "12/31/1969",
        "06/30/2023",
        "07/01/2023",
        "02/29/2024",
        "06/30/2024",
        "04/04/2031",
    ),
]
_EDGE_CASE_TIMES = [
    *(
        None,
        "",
        "12A",
        "0752",
        "0130p",
        "1200a",
        "0945M",
        " 930A",
        "-130P",
        "+1+1A",
        "9 5 P",
    ),
    *(
        "2575P",
        "9930P",
        "1260P",
        "1300P",
        "0030A",
        "0930AX",
        "０７５２A",
        "0752A\n",
        "-130A",
    ),
]
# The year boundary and New York's daylight saving time transitions.
_FREQUENT_DATES = ["12/31/2023", "01/01/2024", "11/05/2023", "03/10/2024"]
_FREQUENT_TIMES = [
    f"{hour}{minute:02}{am_pm}"
    for hour, am_pm in (("11", "P"), ("12", "A"), ("01", "A"), ("02", "A"))
    for minute in (0, 5, 10, 21, 50, 55)
]


def generate_edge_case_tables(seed=7):
    """Generate the rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    tickets = _with_duplicates(rng, _tickets(rng, range(1000, 3000)))
    return {
        "tickets": tickets,
        "ticket_lines": _generate_lines(rng),
        "ticket_feed": _generate_feed(rng, tickets),
        "ticket_corrections": _generate_corrections(rng, tickets),
        "agencies": [
            {"issuing_agency": code, "agency_name": f"UNIT {code}"} for code in "TPS1Z"
        ],
    }


def _generate_ticket(rng, summons_number):
    def sample_value(hot, typical, edge_cases):
        return rng.choice(rng.choices([hot, typical, edge_cases], [35, 53, 12])[0])

    issue_date = date(2023, 11, 1) + timedelta(rng.randrange(135))
    violation_time = f"{rng.randint(1, 12):02}{rng.randrange(60):02}{rng.choice('AP')}"
    return {
        "summons_number": summons_number,
        "issue_date": sample_value(
            _FREQUENT_DATES, [f"{issue_date:%m/%d/%Y}"], _EDGE_CASE_DATES
        ),
        "violation_time": sample_value(
            _FREQUENT_TIMES, [violation_time], _EDGE_CASE_TIMES
        ),
        **{
            column: sample_value([hot], typical, edge_cases)
            for column, (hot, typical, edge_cases) in _VALUE_POOLS.items()
        },
    }


def _tickets(rng, summons_numbers):
    """Generate tickets in random order, including near duplicates that differ in a few fields."""
    first, *others = rng.sample(summons_numbers, len(summons_numbers))
    tickets = [{"summons_number": first}]
    for summons_number in others:
        ticket = _generate_ticket(rng, summons_number)
        if rng.random() < 0.25:
            overrides = {
                column: ticket[column] for column in rng.sample(sorted(ticket), 4)
            }
            ticket = {
                **rng.choice(tickets),
                **overrides,
                "summons_number": summons_number,
            }
        tickets.append(ticket)
    return tickets


def _with_duplicates(rng, rows):
    all_rows = rows + rng.sample(rows, len(rows) // 20) + [rows[1]] * (len(rows) // 4)
    return rng.sample(all_rows, len(all_rows))


def _generate_lines(rng):
    records = _with_duplicates(rng, _tickets(rng, range(700, 1300)))
    lines = [csv_line(row, rng.random() < 0.2).replace("\n", "") for row in records]
    for line in rng.sample(lines, 30):
        pos = rng.randrange(len(line))
        lines += [
            line[:pos],
            line + ",surplus,",
            line + ',"open',
            line[:pos] + "," + line[pos:],
        ]
    lines += [
        "",
        "   ",
        ",",
        '""',
        '"',
        'a"b,c',
        '"a"b,c',
        ' "a,b"',
        "+07,-00",
        "1.5",
        "\t",
    ]
    lines += [HEADER_LINE, HEADER_LINE, '"Summons Number"', "Summons Number ,x"]
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice(["a.csv", "A.csv", "b c"]),
            "line_text": line,
        }
        for line_id, line in enumerate(rng.sample(lines, len(lines)))
    ]


def _generate_feed(rng, tickets):
    feed_tickets = _tickets(rng, range(5000, 6500)) + rng.sample(tickets, 100)
    feed_tickets += rng.sample(feed_tickets, 200)
    arrival_times = [
        datetime(2024, 1, 1, 0, 5),
        datetime(2024, 1, 2),
        datetime(2024, 3, 11, 2, 5),
    ]
    rows = []
    for feed_id, row in enumerate(feed_tickets):
        delay = timedelta(microseconds=rng.choice([0, 0, 1, rng.randrange(10**12)]))
        rows.append(
            {
                "feed_id": feed_id,
                "received_at": rng.choice(arrival_times) + delay,
                **row,
            }
        )
    return _with_duplicates(rng, rows)


def _generate_corrections(rng, tickets):
    targets = rng.sample(tickets, 150) + _tickets(rng, range(9000, 9020))
    rows = []
    for correction_id in range(300):
        target = rng.choice(targets)
        voided = rng.random() < 0.35
        new_values = _generate_ticket(rng, target["summons_number"])
        columns = rng.sample(sorted(new_values), rng.randrange(5))
        updates = {column: new_values[column] for column in columns}
        payload = (
            {"summons_number": target["summons_number"]}
            if voided
            else {**target, **updates}
        )
        corrected_at = datetime(2024, 7, rng.randint(1, 3))
        rows.append(
            dict(
                payload,
                correction_id=correction_id,
                corrected_at=corrected_at,
                voided=voided,
            )
        )
    return _with_duplicates(rng, rows)
