"""Generate a synthetic data directory dominated by edge cases and deliberately malformed rows.

Covers fractional, zero and negative weights, heavy ties, skewed keys (one household and one tract
each hold a third of their table), years with one income or empty bins, and all kinds of unparseable values.
"""

import random
from datetime import timedelta

from ginigrid.definitions import BIN_EDGES
from tests.building import (
    PROFILE_FIELDS,
    RELEASED_AT,
    make_count_cells,
    append_raw_rows,
    make_person_row,
    make_tract_row,
)

_MALFORMED_CELLS = [
    None,
    "",
    "N",
    ".",
    "(D)",
    "1,204",
    "$940",
    "NaN",
    "Infinity",
    "1d",
    "\t5",
    "٣",
]
_EDGE_CASE_NUMBERS = [" 12.0", "2e+02", "+7 ", "-3", "0", ".5", "0012"]
_COUNTIES = [(3, 1), (3, 3), (3, 5), (3, 7), (7, 1), (7, 3), (7, 237), (14, 1), (88, 1)]

GDP_HEADER = (
    "GeoFIPS,GeoName,Region,TableName,LineCode,IndustryClassification,Description,Unit"
)
GDP_HEADER += "".join(f",{year}" for year in range(2001, 2019))


def write_edge_case_tables(data_dir):
    """Write the raw tables with deterministic contents and return the data directory."""
    rng = random.Random(7)
    tables = {
        "survey_persons": _make_person_rows(rng, [2006, 2007, 2008, 2010, 2011])
        + _make_sparse_year_rows(),
        "survey_persons_2018": _make_person_rows(rng, [2018])
        + [make_person_row(1, 500, 2011, sample_id=201101)],
        "county_bins_early": _make_early_bin_rows(rng),
        "county_bins_late": _make_late_bin_rows(rng),
        "tract_bins": _make_tract_rows(rng),
        "county_profiles": _make_profile_rows(rng),
        "gdp_lines": _make_gdp_lines(rng),
        "rural_codes": _make_rural_code_rows(),
        **_make_rent_tables(rng),
        "county_crosswalk": _make_crosswalk_rows(),
    }
    for name, rows in tables.items():
        numbered_rows = [{"row_no": 3 * index, **row} for index, row in enumerate(rows)]
        rng.shuffle(numbered_rows)
        append_raw_rows(data_dir, name, numbered_rows[::2])
        append_raw_rows(data_dir, name, numbered_rows[1::2])
    return str(data_dir)


def _random_income(rng):
    if rng.random() < 0.35:
        return rng.choice(
            [None, 9999999, 0, -4000, 9999, 199999, 3 * 10**9, *BIN_EDGES, 50000, 50000]
        )
    return int(rng.lognormvariate(10.9, 0.95))


def _make_person_rows(rng, years):
    rows = []
    for year in years:
        incomes = [*BIN_EDGES, *(_random_income(rng) for _ in range(500))]
        for serial, income in enumerate(incomes, start=-20):
            state, county = rng.choice(_COUNTIES[:-2] * 8 + _COUNTIES[-2:-1])
            household = make_person_row(
                serial,
                income,
                year,
                statefip=state,
                countyfip=rng.choice([county] * 8 + [0, None]),
                hhwt=rng.choice(
                    [0.0, -2.0, 400.0] + [round(rng.uniform(0.1, 30), 2)] * 15
                ),
                ownershp=rng.choice([1, 1, 2, 2, 0, None]),
                rooms=rng.choice([None, 2, 5]),
                housing_cost=rng.choice([0, 500, 1250, 2500] * 8 + [None, 2**31 - 1]),
            )
            for pernum in rng.sample(range(1, 5), rng.randint(1, 3)):
                release_offset = timedelta(
                    days=rng.randint(-900, 20), microseconds=rng.randint(0, 10**6)
                )
                weight = rng.choice([0.0, 2.5, 7.0, 11.1])
                rows.append(
                    household
                    | {
                        "pernum": pernum,
                        "perwt": weight,
                        "issued_at": RELEASED_AT + release_offset,
                    }
                )
    overrides = [
        {},
        {"hhincome": None},
        {"hhincome": 1},
        {"hhwt": 3.0},
        {"countyfip": None},
        {"year": 2007},
    ]
    resent_rows = [
        row | rng.choice(overrides) for row in rng.sample(rows, len(rows) // 10)
    ]
    hot_key_rows = [rows[40] | {"hhincome": i % 7} for i in range(len(rows) // 2)]
    return rows + resent_rows + hot_key_rows


def _make_sparse_year_rows():
    """Build sparse years: 2012 has one income, 2013 three, 2014 only zeros and 2015 no positive weight."""
    return [
        make_person_row(1, 700, 2012),
        make_person_row(2, None, 2012),
        make_person_row(1, -100, 2013),
        make_person_row(2, 20000, 2013),
        make_person_row(2**62, 90000, 2013, statefip=7),
        make_person_row(1, 0, 2014),
        make_person_row(2, 0, 2014, statefip=101, countyfip=1234),
        make_person_row(1, 100, 2015, hhwt=0.0),
        make_person_row(2, 300, 2015, hhwt=-1.0),
    ]


def _make_bin_cells(rng):
    scenario_draw = rng.random()
    counts = [rng.randint(0, 90) for _ in range(16)]
    if scenario_draw < 0.06:
        counts = [0] * 16
    elif scenario_draw < 0.12:
        counts = [0] * 15
        counts.insert(rng.choice([0, 7, 15]), 12)
    cells = make_count_cells(counts)
    if scenario_draw > 0.75:
        cells[rng.choice(list(cells))] = rng.choice(
            _MALFORMED_CELLS if scenario_draw > 0.88 else _EDGE_CASE_NUMBERS
        )
    return cells


def _format_code_randomly(rng, code, width):
    return rng.choice([str(code), f"{code:0{width}d}", f" {code:0{width}d} "])


def _sample_counties(rng):
    return rng.sample(_COUNTIES, len(_COUNTIES) - 1) + [rng.choice(_COUNTIES)]


def _make_early_bin_rows(rng):
    file_names = [
        "B_with_ann.csv",
        "a_with_ann.csv",
        "b_with_ann.csv",
        "c_with_ann.csv",
        "a_WITH_ANN.csv",
    ]
    return [
        {"file_name": file_name, "geo_id2": key, **_make_bin_cells(rng)}
        for file_name in file_names
        for key in [
            "Area code",
            None,
            "",
            *(
                _format_code_randomly(rng, s * 1000 + c, 5)
                for s, c in _sample_counties(rng)
            ),
        ]
    ]


def _make_late_bin_rows(rng):
    return [
        {
            "file_name": rng.choice(["one_county.csv"] * 12 + ["county.csv.bak"]),
            "year": year,
            "statea": _format_code_randomly(rng, state, 2),
            "countya": rng.choice(
                [_format_code_randomly(rng, county, 3)] * 20 + [None, "x", "1234"]
            ),
            **_make_bin_cells(rng),
        }
        for year in [
            "Data File Year",
            None,
            "211",
            " 2010",
            *map(str, range(2011, 2019)),
        ]
        for state, county in _sample_counties(rng)
    ]


def _make_tract_rows(rng):
    def make_revision(tract_code, year, max_delay_days):
        state, county = _COUNTIES[tract_code % len(_COUNTIES)]
        return make_tract_row(
            _format_code_randomly(rng, tract_code, 6),
            year=year,
            statea=_format_code_randomly(rng, state, 2),
            countya=str(county),
            issued_at=RELEASED_AT + timedelta(days=rng.randint(0, max_delay_days)),
            **_make_bin_cells(rng),
            file_name=rng.choice(["a.csv", "A.csv", "a.csv "]),
            area_name="ñ" * rng.choice([3, 4000]),
        )

    years = [2006, 2007, 2008, 2010, 2011, 2013, 2018]
    rows = [make_revision(rng.randint(1, 60), rng.choice(years), 2) for _ in range(600)]
    rows += [make_tract_row(99, year=year) for year in range(2005, 2019)]
    rows += [
        make_tract_row(1, year="Data File Year"),
        make_tract_row("rest"),
        make_tract_row(1, statea=None),
        make_tract_row(1, year="2006-2010"),
    ]
    base_row = make_revision(1, 2007, 0)
    hot_key_rows = [
        rng.choice(
            [
                make_revision(1, 2007, 200),
                base_row | {"issued_at": RELEASED_AT + timedelta(days=day)},
            ]
        )
        for day in range(300)
    ]
    return rows + rng.sample(rows, 30) + hot_key_rows


def _make_profile_rows(rng):
    def make_cell():
        return rng.choice(
            [str(rng.randint(1, 5000))] * 25
            + ["0", rng.choice(_MALFORMED_CELLS + _EDGE_CASE_NUMBERS)]
        )

    file_names = [f"p{index:02d}.csv" for index in range(12)] + ["p03.txt", "p04.CSV"]
    return [
        {
            "file_name": file_name,
            **{field: make_cell() for field in PROFILE_FIELDS},
            "c001": key,
        }
        for file_name in file_names
        for key in [
            "Geo_FIPS",
            None,
            "99001",
            *(
                _format_code_randomly(rng, s * 1000 + c, 5)
                for s, c in _sample_counties(rng)
            ),
        ]
    ]


def _make_rent_tables(rng):
    area_names = [
        "Plain",
        " Spaced ",
        '"Å, Ö ""old"", part"',
        '  "after, spaces"',
        '""',
        "",
        f'"{"long, " * 3000}"',
    ]
    files, lines = [], []
    for file_name in [f"r{index:02d}.csv" for index in range(12)] + ["r05.txt"]:
        fields = [
            "fips",
            "fips2010",
            "areaname",
            *(f"rent50_{rooms}" for rooms in range(rng.randint(3, 5))),
        ]
        rng.shuffle(fields)
        header = ",".join(
            rng.choice([field, field.upper(), f" {field} ", f'"{field}"'])
            for field in fields
        )
        files.append(
            {
                "file_name": file_name,
                "header_text": rng.choice(["", "\N{BYTE ORDER MARK}"]) + header,
            }
        )
        texts = [header, "", None, "Source: made up"]
        for state, county in _sample_counties(rng) * 2:
            area_code = (state * 1000 + county) * 100000 + rng.randint(1, 3)
            values = {
                "fips": _format_code_randomly(rng, area_code, 10),
                "fips2010": f'"{area_code}"',
                "areaname": rng.choice(area_names),
            }
            rents = [str(rng.randint(400, 2000))] * 20 + [
                '"1,150"',
                ' "900"',
                "",
                "$940",
                " 7.5e2",
            ]
            cells = [values.get(field, rng.choice(rents)) for field in fields] + [
                "surplus"
            ]
            texts.append(
                ",".join(cells[: rng.choice([3] + [len(fields), len(cells)] * 8)])
            )
        lines += [{"file_name": file_name, "line_text": text} for text in texts]
    return {
        "rent_files": files,
        "rent_lines": lines + [{"file_name": "unlisted.csv", "line_text": "1,1,1"}],
    }


def _make_gdp_lines(rng):
    areas = [
        (' "00000"', '"United States"'),
        ('"0003001"', '"Again, Ö"'),
        ("3000", ""),
        ('"9"', '"united states"'),
    ]
    areas += [(f' "{s:02d}{c:03d}"', f'"County {c}, State"') for s, c in _COUNTIES[:-1]]
    industries = [
        '"All industry total"',
        "All industry total",
        '" All industry total"',
        '"  Mills, mines "',
        "",
    ]
    texts = [GDP_HEADER, "GeoFIPS,GeoName,Region", '"Note: made up"', None, ' "07001"']
    for area_code, area_name in areas:
        for industry in industries:
            cells = [
                rng.choice(
                    [str(rng.randint(1, 10**7))] * 9 + ["(D)", " (NA)", "(X)", "", "0"]
                )
                for _ in range(19)
            ]
            metadata_cells = [
                area_code,
                area_name,
                "1",
                "T",
                rng.choice(["1", " 12", "x", "1234567890"]),
                '"52, 53"',
                industry,
                "U",
            ]
            texts.append(
                ",".join(metadata_cells + cells[: rng.choice([10, 18, 18, 19])])
            )
    return [{"line_text": text} for text in texts]


def _make_rural_code_rows():
    rows = [
        ("3001", "2"),
        ("03001", "5"),
        ("3003", None),
        ("3003", "4"),
        (" 7001 ", " 12 "),
        ("7237", "x"),
        ("7003", "1234567890"),
        ("123456", "9"),
        ("88001", "0"),
        (None, None),
        ("Codes as of 2013", "1"),
    ]
    return [
        {"fips": fips, "rucc_2013": rural_code, "population_2010": "1,500"}
        for fips, rural_code in rows
    ]


def _make_crosswalk_rows():
    rows = [
        ("3001", "3001", "ceded", 2012, 900),
        ("03001", " 3003 ", "ceded", 2012, 100),
        ("3001", "3003", "ceded", None, 5),
        ("99999", "3001", "dissolved", None, 1),
        ("3005", "3007", "dissolved", 2010, None),
        ("7001", "7003", "combined", None, 40),
        ("7237", "7237", "combined", None, 70),
        ("7237", "7999", "combined", 2015, 30),
        ("14001", "14001", "ceded", 2008, 0),
        ("14001", "88001", "ceded", 2008, 0),
        ("3007", "3007", "ceded", 2007, 10),
        ("3007", "3005", "ceded", 2007, None),
        ("3003", None, "dissolved", None, 1),
        (None,) * 5,
        ("Source: made up", "1", None, None, None),
    ]
    return [
        dict(zip(["area_fips", "fips", "change", "last_year", "population"], row))
        for row in rows
    ]
