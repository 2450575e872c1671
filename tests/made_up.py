"""Synthetic test data, including deliberately corrupted lines. Contains no real data."""

from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import count, product
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wearline.sources.schemas import FEATURES, TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

TRAIN_CYCLES = {
    1: range(1, 181),
    2: [cycle for cycle in range(1, 140) if cycle % 7],
    3: range(1, 51),
    4: range(1, 50),
    5: [137, 138, 139],
    6: [1],
    7: [*range(1, 420), 4_000, 16_383, 16_384, 40_000],
    -8: range(60, 131),
    2**62: range(1, 66),
}
TEST_CYCLES = {
    11: range(1, 120),
    12: [1],
    13: range(3, 100, 2),
    14: range(1, 51),
    15: [5, 900],
    2**45: range(1, 9),
}


def _parse_arrow_type(type_name):
    return (
        pa.list_(_parse_arrow_type(type_name[6:-1]))
        if type_name.startswith("array<")
        else _ARROW_TYPES[type_name]
    )


def make_arrow_table(name, rows):
    schema = pa.schema(
        (field.split()[0], _parse_arrow_type(field.split()[1]))
        for field in TABLE_SCHEMAS[name].split(", ")
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_part(data_dir, name, rows, part=0):
    path = Path(data_dir, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path / f"part-{part}.parquet")


def write_tables(data_dir, tables, parts=1):
    for (name, rows), part in product(tables.items(), range(parts)):
        write_part(data_dir, name, rows[part::parts], part)
    return str(data_dir)


def make_failure_rows(lifetimes, fleet_id=1, first_engine=1):
    """Build telemetry rows containing only each engine's last cycle."""
    return [
        (engine, fleet_id, engine, int(lifetime))
        for engine, lifetime in enumerate(lifetimes, first_engine)
    ]


def readings(engine_id, first_reading=0, **series):
    """Build an engine's telemetry rows from a {cycle: value} mapping per feature. Unspecified values are null."""
    return [
        (100_000 * engine_id + first_reading + cycle, 1, engine_id, cycle, None)
        + tuple(series.get(name, {}).get(cycle) for name in FEATURES)
        for cycle in sorted(set().union(*series.values()))
    ]


def line(engine, cycle, **fields):
    return (
        " ".join(
            [
                str(engine),
                str(cycle),
                *(fields.get(name, f"{i}.5") for i, name in enumerate(FEATURES)),
            ]
        )
        + "  "
    )


def make_network_row(network_id, kind, features, rng, hidden_size=64):
    def sample_weights(*shape):
        return rng.normal(0, 1.5 / np.sqrt(shape[-1]), shape).ravel()

    n = len(features)
    recurrent = [
        sample_weights(4 * hidden_size, n),
        sample_weights(4 * hidden_size, hidden_size),
        sample_weights(4 * hidden_size),
    ]
    head = [
        sample_weights(32, hidden_size),
        sample_weights(32),
        sample_weights(16, 32),
        sample_weights(16),
        150 * sample_weights(16),
        [60.0],
    ]
    return (
        network_id,
        kind,
        features,
        rng.normal(size=n),
        rng.uniform(5, 9, n),
        *recurrent,
        *head,
    )


def _maybe_corrupt(rng, value, probability):
    return (
        [None, nan, inf, -inf][rng.integers(4)] if rng.random() < probability else value
    )


def _with_duplicates(rng, rows):
    """Duplicate every tenth row, repeat one row to fill about a third of the table, and randomise the order."""
    rows = rows + rows[::10] + [rows[3]] * (len(rows) // 2)
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_telemetry(rng, cycles_by_engine):
    rows, reading_id = [], 0
    for engine, cycles in cycles_by_engine.items():
        cycles_with_duplicates = [
            *cycles,
            *rng.choice(cycles, len(cycles) // 8).tolist(),
        ]
        for cycle in sorted(
            cycles_with_duplicates,
            key=lambda cycle: cycle + (rng.exponential(1.5) if engine != 3 else 0),
        ):
            reading_id += int(rng.choice([1, 2**15, 2**39], p=[0.9, 0.08, 0.02]))
            capped_rul = min(max(cycles) - cycle, 150)
            values = {
                name: round(rng.normal(capped_rul * (i - 11) / 200, 1), 3)
                for i, name in enumerate(FEATURES)
            }
            values |= {
                "tra": 518.67,
                "mach_nr": rng.normal(0, 0.002),
                "bpr": 1e6 + rng.normal(0, 0.05),
                "epr": None,
            }
            # p2 varies overall, but is constant across the readings where farb is present.
            values |= (
                {"p2": 14.62, "farb": rng.normal()}
                if cycle % 3
                else {"p2": rng.normal(1e7), "farb": nan}
            )
            values |= {"nf_dmd": 1.0 if engine == 6 else None} | (
                {"t30": None} if engine in (2, 13) else {}
            )
            flown_at = (
                datetime(2030, 1, 1, tzinfo=UTC) + timedelta(hours=cycle)
                if cycle % 11
                else None
            )
            features = [
                _maybe_corrupt(rng, value, 0.04 if cycle % 37 else 1)
                for value in values.values()
            ]
            rows.append(
                (
                    reading_id,
                    engine % 3 + (cycle > 170),
                    engine,
                    cycle,
                    flown_at,
                    *features,
                )
            )
    return _with_duplicates(rng, rows)


def _make_telemetry_lines():
    valid_numbers = ["1.", ".5", "+2e3", "-1E-2", "007", "1e-999", "9" * 120]
    invalid_numbers = [
        "",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "3,5",
        "1d",
        "2f",
        "0x1p3",
    ]
    invalid_numbers += ["\t4", "5\n", ".", "e5", "1_0", "٣"]
    invalid_keys = ["0", "-1", "+1", "1.0", "", "1e3", "١", str(2**63), "1\t"]
    texts = [
        *(
            line(21, cycle, t24=text)
            for cycle, text in enumerate(valid_numbers + invalid_numbers, 1)
        ),
        *(line(key, 1) for key in invalid_keys),
        *(line(22, key) for key in [*invalid_keys, 2**31]),
        *(
            None,
            "",
            "   ",
            "\t",
            "23",
            "23 ",
            "23 4",
            "23 5 1.5",
            "23 6\n",
            " " + line(23, 7),
            "# " + "käse " * 900,
        ),
        *(
            line(2**63 - 1, 2**31 - 1),
            line("0" * 30 + "24", "003"),
            line(24, 4) + "extra x",
            line(24, 5).strip(),
        ),
        *(
            line(24, 6).strip() + "\r",
            line(24, 7).replace(" ", "\t"),
            "engine cycle " + " ".join(FEATURES),
        ),
        *(line(1, 2), line(1, 2, t24="ERR"), line(2, 7), line(2, 7)),
    ]
    rows = [(1, kind, text) for kind in ("train", "patch", "test") for text in texts]
    for delivery, engine in product(range(2, 11), (30, 4, 2**41)):
        descending_cycles = range(delivery**2, 0, -1)
        rows += [
            (delivery, "test", line(engine, cycle, t50=str(cycle * delivery)))
            for cycle in descending_cycles
        ]
    return [(7 * line_id, *row) for line_id, row in enumerate(rows)]


def make_corrupted_lines(n):
    """Corrupt valid lines with a few random edits each, often in the key fields, and truncate some of them."""
    rng = np.random.default_rng(5)
    replacements = [*"107.-+eE \txd\r\0é", " ", " ", "NaN", "00", "9" * 10]

    def corrupt_line(text):
        for _ in range(rng.integers(1, 4)):
            start = rng.integers(len(text) + 1 if rng.random() < 0.6 else 7)
            text = (
                text[:start]
                + replacements[rng.integers(len(replacements))]
                + text[start + rng.integers(3) :]
            )
        return text[: rng.integers(len(text) + 1)] if rng.random() < 0.15 else text

    return [
        (line_id, 1, "train", corrupt_line(line(line_id % 50, line_id % 9)))
        for line_id in range(n)
    ]


def _make_truth_files():
    texts = [
        " 5\t\r\n\r\n 200 \n007",
        "1\n2\n",
        "1\n2\n3\n4",
        "1\n2.0\n3",
        "1\n2 3\n4",
        "1\n2\n1234567890",
        "",
        None,
    ]
    return [*enumerate(texts, 2), (1, "1\n2\n3\n4\n5\n6\n"), (99, "1\n")]


def _make_scores(rng):
    ids = count(1)
    engine_cycles = [
        (engine, cycle) for engine in (1, 2, 5, 6, 99) for cycle in range(1, 190, 3)
    ]
    engine_cycles += [(7, cycle) for cycle in (5, 16_383, 16_384, 39_990, 40_001)]
    engine_cycles += [
        (engine, max(cycles) + offset)
        for engine, cycles in TEST_CYCLES.items()
        for offset in (0, 1)
    ]
    keys = [
        (model, *engine_cycle) for model in (1, 2, 9) for engine_cycle in engine_cycles
    ]
    rows = [
        (next(ids), *key, _maybe_corrupt(rng, rng.normal(70, 60), 0.1))
        for key in keys + keys[::4]
    ]
    rescored = [(3, 1, 1, 9.0), (3, 1, 1, nan), (5, 1, 2, 1e30), (5, 1, 2, 8.0)]
    rows += [(next(ids), *row) for row in [*rescored, (5, 11, 119, 30.0)]]
    return _with_duplicates(rng, rows)


def _make_draws(rng):
    engine_cycles_by_split = {
        "train": [(1, 60), (1, 170), (2, 139), (2, 140), (99, 5)],
        "val": [(3, 10), (3, 50), (3, 51), (7, 39_999), (98, 1)],
        "test": [(engine, max(cycles)) for engine, cycles in TEST_CYCLES.items()],
    }
    rows = [
        (
            *engine_cycle,
            method,
            split,
            draw_no,
            _maybe_corrupt(rng, rng.normal(60, 40), 0.15),
        )
        for method, n_draws in (("mc_dropout", 100), ("ensemble", 12), ("untrained", 1))
        for split in engine_cycles_by_split
        for engine_cycle in engine_cycles_by_split[split]
        for draw_no in range(int(rng.integers(1, 5)) if n_draws > 1 else 1, n_draws + 1)
        if (method, split) != ("untrained", "train")
    ]
    return _with_duplicates(
        rng, rows + [(4, 9, "ensemble", "val", draw_no, 0.1) for draw_no in range(1, 8)]
    )


def _make_losses(rng):
    def sample_loss():
        return [None, nan, inf, rng.uniform(0, 900)][min(rng.integers(40), 3)]

    runs = list(product((1, 2), (20, 50), (64,), (1, 2), (0.2,)))
    rows = [
        (*run, epoch, phase, batch, int(rng.integers(1, 65)), sample_loss())
        for run, epoch, phase, batch in product(
            runs, range(1, 6), ("train", "val"), (1, 2, 3)
        )
    ]
    tied_rows = [
        (1, 30, hidden_size, 1, 0.3, epoch, "val", 1, 5, 4.0)
        for hidden_size in (64, 128)
        for epoch in (2, 3)
    ]
    long_run_losses = {
        1: None,
        900: 25.0,
        1_500: 36.0,
        2_100: nan,
        5_000: 16.0,
        5_001: 49.0,
        2**31 - 1: 16.0,
    }
    rows += [
        (4, 20, 64, 1, 0.2, epoch, "val", 1, 8, mse)
        for epoch, mse in long_run_losses.items()
    ]
    return _with_duplicates(
        rng, [*rows, *tied_rows, (3, 20, 64, 1, 0.2, 1, "train", 1, 64, 9.0)]
    )


def _make_knots(rng):
    invalid_knots = [
        (-1, 0.1),
        (2, 1.5),
        (nan, 0.3),
        (inf, 0.9),
        (2, nan),
        (None, 0.2),
        (2, None),
    ]
    curves = {
        1: [(1, 0.2), (3, 0.6), (3, 0.4), *invalid_knots],
        2: [(120, 0.5)],
        3: [(0, 1.0)],
        4: [(0, 0.1), (100, 0.7), (200, 0.3), (333, 0.8), (949, 0.9)],
        5: [(None, None)],
        6: [
            (age, (age / 400) ** 3 * rng.uniform(0.9, 1))
            for age in rng.uniform(20, 400, 6000)
        ],
        7: [(0, 1.0), (10, 1.0), (20, 0.5)],
    }
    return _with_duplicates(
        rng, [(curve, *knot) for curve, knots in curves.items() for knot in knots]
    )


@cache
def awkward_tables():
    rng = np.random.default_rng(7)
    return {
        "train_cycles": _make_telemetry(rng, TRAIN_CYCLES),
        "test_cycles": _make_telemetry(rng, TEST_CYCLES),
        "engine_truth": [
            (11, 20),
            (12, 300),
            (13, None),
            (14, 125),
            (2**45, 20),
            (77, 3),
        ],
        "telemetry_lines": _make_telemetry_lines(),
        "delivered_rul": _make_truth_files(),
        "fleets": [(0, "a", None, 5e4, None), (1, "b", 2e3, None, None)],
        "scoring_models": [
            (1, ' twin, "β" ', 50, 64, 1, 0.2),
            (2, ' twin, "β" ', None, None, None, None),
            (3, "", 20, None, 2, 1 / 3),
            (4, None, None, None, None, None),
            (5, "back\\slash\r\nand lines\n", None, None, None, None),
        ],
        "model_scores": _make_scores(rng),
        "prediction_draws": _make_draws(rng),
        "batch_losses": _make_losses(rng),
        "cdf_knots": _make_knots(rng),
        "networks": [
            make_network_row(1, "single", ["t50", "altitude", "w32"], rng),
            make_network_row(-2, "single", ["t30"], rng),
            *(
                make_network_row(3 + i, "member", list(FEATURES[3 + i : 7 : 2]), rng)
                for i in range(3)
            ),
        ],
    }
