"""Small hand-written inputs.  All quote values here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from quotelake.schemas import EXPECTED_HEADER, QUOTE_FILES_SCHEMA, QUOTE_LINES_SCHEMA

# A made-up nine-line quote file: a repeated line, a zero buy rate, a missing
# sell rate, a name that only shares a prefix with a wanted one, and an
# unwanted bond.
GOLDEN_LINES = [
    EXPECTED_HEADER,
    "Tesouro IPCA+;15/05/2035;01/02/2024;5,00;5,25;2000,00;1990,00;1989,00",
    "Tesouro Prefixado;01/01/2029;01/02/2024;10,00;10,50;600,00;598,00;597,50",
    "Tesouro IPCA+;15/05/2045;01/02/2024;4,00;4,50;1000,00;990,00;989,00",
    "Tesouro IPCA+;15/05/2045;01/02/2024;4,00;4,50;1000,00;990,00;989,00",
    "Tesouro IPCA+;15/05/2035;02/02/2024;0,00;5,75;0,00;2010,00;2009,00",
    "Tesouro Prefixado;01/01/2029;02/02/2024;10,25;;601,00;599,00;598,50",
    "Tesouro Prefixado;01/01/2031;02/02/2024;8,00;8,25;500,00;498,00;497,50",
    "Tesouro IPCA+ com Juros Semestrais;15/08/2040;01/02/2024;5,50;5,75;4000,00;3990,00;3989,00",
    "Tesouro Selic;01/03/2029;01/02/2024;0,15;0,16;14000,00;13990,00;13989,00",
]

RUN_AT = dt.datetime(2024, 3, 1, 12, 0, 0)


def quote_files(spark, entries):
    """entries: (file_id, run_at[, landed_at])."""
    rows = [(fid, f"quotes_{fid}.csv", "feed.test", run_at, (rest[0] if rest else run_at))
            for fid, run_at, *rest in entries]
    return spark.createDataFrame(rows, QUOTE_FILES_SCHEMA)


def quote_lines(spark, files_lines):
    """files_lines: {file_id: [line text, ...]} numbered from 1."""
    rows = [(fid, i + 1, text) for fid, lines in files_lines.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, QUOTE_LINES_SCHEMA)


def golden(spark, file_id: int = 1, run_at: dt.datetime = RUN_AT):
    return quote_files(spark, [(file_id, run_at)]), quote_lines(spark, {file_id: GOLDEN_LINES})
