"""Generator for a small synthetic test source in which nearly every row has a data quality issue.

Values are sampled from short lists, so ties, duplicates, boundary values and broken foreign keys are common. The
only guarantees are that required columns are non-null and rows with the same ID and `updated_at` are exact duplicates.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tests.builders import utc_timestamp, code, make_tariff

BLANKS = ["", " ", "\t\n", "\N{IDEOGRAPHIC SPACE}"]
# A no-break space does not count as blank. The last two IDs sort in opposite orders by code point and in UTF-16.
EDGE_CASE_IDS = [
    "",
    " ",
    "\N{NO-BREAK SPACE}",
    "it's",
    "back\\slash",
    "${env:HOME}",
    'a,"b"',
    "\N{FULLWIDTH TILDE}",
    "\U0001f600",
]

TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, tzinfo=UTC),
    datetime(1970, 1, 1, tzinfo=UTC),
    *(datetime(2025, month, 1, 6, tzinfo=UTC) for month in (7, 9, 12)),
    datetime(2025, 11, 2, 8, 30, 59, 999999, tzinfo=UTC),
    *(utc_timestamp(1, 5, month) for month in (1, 2, 3, 4, 5)),
    utc_timestamp(14, 22),
    utc_timestamp(15) - timedelta(microseconds=1),
    utc_timestamp(15),
    utc_timestamp(20),
    utc_timestamp(1, 5, 6),
    utc_timestamp(1, 23, 6),
]
START_DATES = [
    date(2020, 1, 1),
    date(2020, 1, 1),
    date(2025, 9, 1),
    date(2025, 9, 2),
    date(2026, 6, 1),
    date(2026, 7, 1),
]
END_DATES = [
    None,
    None,
    None,
    None,
    date(2026, 5, 31),
    date(2026, 6, 1),
    date(2027, 1, 1),
]
FLAGS = [True, True, True, False, None]
STATUSES = [
    "INACTIVE",
    "PENDING",
    "CLOSED",
    "SUSPENDED",
    "ACT",
    "ina",
    "PND",
    "CLO",
    "SUS",
    "DIS",
    " ACTIVE",
    "",
    "?",
]
NAMES = [
    "o'NEIL-sMITH",
    " de  la cruz ",
    "ÉLODIE",
    "Łucja\tmay",
    'line\r\n"break"',
    "-",
    "x" * 150,
    *BLANKS,
]
MONTHS = [
    "2025-06",
    "2025-09",
    "2026-02",
    "2026-03",
    "2026-04",
    "2026-05",
    "2026-05",
    "2026-05",
]
BAD_MONTHS = [
    "",
    " ",
    "2026-5",
    "2025-13",
    "03/2026",
    "1899-12",
    "1900-01",
    "2024-02",
    "2026-05\n",
    "other",
]
AMOUNTS = [
    None,
    "0",
    "-0.01",
    "8.50",
    "57.50",
    "66.00",
    "71.23",
    "71.28",
    "71.34",
    "99999999.99",
]

TARIFFS = {
    "HOME": '{"fixed": 8.5, "energy": 0.115, "demand": null, "tax": 0.08}',
    "SHOP": '{"fixed": "22.005", "energy": "0.1050005", "demand": 8.5, "tax": 8.5e-2}',
    "CREDIT": '{"fixed": 5, "energy": -0.03, "tax": 0}',
    "NO-TAX": '{"fixed": 5, "energy": 0.1, "tax": null}',
    "JUNK": '{"fixed": "n/a", "Energy": 0.1, "demand": true, "tax": {"rate": 1}}',
    "HUGE": '{"fixed": 99999999.995, "energy": 10000, "tax": 0.1}',
    "LIST": '[{"fixed": 1}]',
    "TORN": '{"fixed": 1, "ene',
    "TAIL": '{"fixed": 1, "energy": 0.1, "tax": 0}}',
    "NONE": None,
}


class DirtySource:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.customers = self._ids("C", 45)
        self.accounts = self._ids("A", 70)
        self.premises = self._ids("P", 90)
        self.meters = self._ids("M", 130)

    def tables(self) -> dict[str, list[dict]]:
        usage_ids = [*self._ids("U", 520), "U" * 31, "U" * 101, "U" * 101 + "2"]
        return {
            "utility_customer": self._versions(
                "customer_id", self.customers, self._customer
            ),
            "customer_contact": self._versions(
                "contact_id", self._ids("K", 170), self._contact
            ),
            "energy_account": self._versions(
                "energy_account_id", self.accounts, self._account
            ),
            "billing_account": self._versions(
                "billing_account_id", self._ids("B", 100), self._billing_account
            ),
            "premise": self._versions("premise_id", self.premises, self._premise),
            "meter": self._versions("meter_id", self.meters, self._meter),
            "monthly_usage": self._versions("usage_id", usage_ids, self._bill),
            "code_value": self._codes(),
            "etl_job_run": [
                self._run(run_id) for run_id in self.random.sample(range(1, 90), 45)
            ],
            "etl_watermark": self._watermarks(),
            "etl_reconciliation": [self._figure(recon_id) for recon_id in range(150)],
            "etl_record_error": [
                self._error(error_id, usage_ids)
                for error_id in self.random.sample(range(900), 300)
            ],
        }

    def _ids(self, prefix: str, count: int) -> list[str]:
        return [f"{prefix}{number}" for number in range(count)] + EDGE_CASE_IDS

    def _any(self, values: list):
        return self.random.choice(values)

    def _mostly(
        self, default, alternatives: list, alternative_probability: float = 0.15
    ):
        return (
            self._any(alternatives)
            if self.random.random() < alternative_probability
            else default
        )

    def _parent(self, ids: list[str]) -> str:
        """Return a random foreign key that is skewed toward the first ID and sometimes has no matching parent."""
        return self._mostly(self._any(ids), [ids[0], ids[0], "nobody"], 0.2)

    def _versions(
        self, id_column: str, ids: list[str], build_row: Callable[[], dict]
    ) -> list[dict]:
        rows = []
        for record_id in ids:
            row = build_row()
            for updated_at in self.random.sample(TIMESTAMPS, self._any([1, 1, 2, 3])):
                row = {
                    name: self._mostly(row[name], [value], 0.3)
                    for name, value in build_row().items()
                }
                version = {
                    **row,
                    id_column: record_id,
                    "created_at": self._any(TIMESTAMPS),
                    "updated_at": updated_at,
                }
                rows += [version] * self._any([1, 1, 1, 2])
        self.random.shuffle(rows)
        return rows

    def _customer(self) -> dict:
        return {
            "first_name": self._mostly("Ada", NAMES, 0.25),
            "last_name": self._mostly("Quill", NAMES, 0.25),
            "middle_name": self._mostly(None, [*NAMES, "y" * 300], 0.4),
            "name_suffix": self._any([None, "Jr"]),
            "customer_type": self._mostly(
                self._any(["RESIDENTIAL", "INDUSTRIAL"]), ["COMMERCIAL", "OTHER", " "]
            ),
            "preferred_language": self._any([None, "ES", ""]),
            "account_status": self._mostly("ACTIVE", STATUSES, 0.3),
            "deleted_flag": self._mostly("N", ["Y", "Y", "y", "?", None], 0.4),
        }

    def _contact(self) -> dict:
        contact_type = self._any(
            ["EMAIL", "EMAIL", "PHONE", "PHONE", "MAILING", " email", "PHONE ", "FAX"]
        )
        number = self.random.randrange(40)
        emails = [
            f" Box{number}@Mail.example ",
            f"box{number}@mail.example",
            "a@b@c.d",
            "@x.y",
            "a@.b",
            "a@b.",
            "a@b..c",
        ]
        phones = [
            f"(555) 555-01{number:02d}",
            f"+1 555 555 01{number:02d}",
            "25555550100",
            "1555555010",
            "555-0100",
            "٥" * 10,
        ]
        return {
            "customer_id": self._parent(self.customers),
            "contact_type": contact_type,
            "contact_value": self._mostly(
                self._any(phones if "PHONE" in contact_type else emails), BLANKS
            ),
            "is_primary": self._any(FLAGS),
            "is_verified": self._any(FLAGS),
            "effective_date": self._any(START_DATES),
            "end_date": self._any(END_DATES),
        }

    def _account(self) -> dict:
        return {
            "customer_id": self._parent(self.customers),
            "account_number": self._mostly(
                f"N{self.random.randrange(150)}", [*BLANKS, "N0", "N0"]
            ),
            "account_status": self._mostly("ACTIVE", STATUSES, 0.3),
            "service_type": self._any([None, "GAS", "STEAM"]),
            "rate_class": self._mostly("RESIDENTIAL", ["OTHER", " "]),
            "open_date": self._any(START_DATES),
            "close_date": self._any(END_DATES),
            "deleted_flag": self._mostly("N", ["Y", "Y", "n", None], 0.4),
        }

    def _billing_account(self) -> dict:
        return {
            "energy_account_id": self._parent(self.accounts),
            "billing_account_nbr": self._mostly(
                f"BN{self.random.randrange(999)}", BLANKS
            ),
            "billing_cycle": self._mostly(
                "20", ["01", "00", "21", "1", "01\n", ""], 0.3
            ),
            "payment_method": self._any([None, "ONLINE"]),
            "auto_pay_enrolled": self._any(FLAGS),
            "paperless_enrolled": self._any(FLAGS),
            "effective_date": self._any(START_DATES),
            "end_date": self._any(END_DATES),
        }

    def _premise(self) -> dict:
        return {
            "energy_account_id": self._parent(self.accounts),
            "address_line1": self._mostly(" 1 Mill Lane ", BLANKS),
            "address_line2": self._any([None, None, "", " Flat 2 "]),
            "city": self._mostly("NORBY", NAMES, 0.4),
            "state_code": self._mostly("VT", ["DC", "vt", " VT", "PR", "", "É"], 0.3),
            "zip_code": self._mostly(
                "05001", ["05001-1234", "0500", "05001\n", " 05001 ", "", "٠٥٠٠١"], 0.3
            ),
            "county": self._any([None, "", "grand-isle"]),
            "geo_latitude": self._any([None, "90", "-90.000001", "44.5"]),
            "geo_longitude": self._any([None, "-180", "180.000001", "-72.5", "-72.5"]),
            "premise_type": self._mostly("RESIDENTIAL", [None, "farm"]),
            "effective_date": self._any(START_DATES),
            "end_date": self._any(END_DATES),
        }

    def _meter(self) -> dict:
        return {
            "premise_id": self._parent(self.premises),
            "meter_number": self._mostly(f"MN{self.random.randrange(25)}", BLANKS),
            "meter_type": self._any(["AMI", "AMI", None, "ami"]),
            "multiplier": self._any([None, "1", "1", "0", "-1", "40", "0.0005"]),
            "install_date": self._any(START_DATES),
            "removal_date": self._any(END_DATES),
            "is_active": self._any([*FLAGS, False]),
        }

    def _bill(self) -> dict:
        return {
            "energy_account_id": self._parent(self.accounts),
            "premise_id": self._parent(self.premises),
            "meter_id": self._parent(self.meters),
            "billing_month": self._mostly(self._any(MONTHS), BAD_MONTHS),
            "bill_start_date": date(2026, 5, 1),
            "bill_end_date": self._mostly(
                date(2026, 5, 31),
                [date(2026, 5, 1), date(2026, 4, 30), date(2026, 6, 1)],
            ),
            "billing_days": self._mostly(31, [0, -1, 1, 32, 45, 46]),
            "kwh_usage": self._mostly(
                "500",
                ["0", "3", "850.5", "-0.001", "500.001", "500.002", "999999999.999"],
                0.5,
            ),
            "kwh_adjusted": self._any([None, "510"]),
            "peak_demand_kw": self._mostly(
                None, ["0", "5.005", "5.015", "-0.025", "9999999.999"], 0.4
            ),
            "prev_meter_reading": self._any([None, "100", "100", "100.001", "700"]),
            "curr_meter_reading": "600",
            "read_type": self._mostly(
                "ACTUAL", ["ESTIMATED", "ESTIMATED", None, " estimated", ""], 0.3
            ),
            "rate_plan": self._mostly(
                self._any(["HOME", "SHOP"]), [*TARIFFS, "OLD", "home", " "], 0.3
            ),
            **{
                name: self._any(AMOUNTS)
                for name in ("fixed_charge", "energy_charge", "demand_charge")
            },
            **{
                name: self._any(AMOUNTS)
                for name in ("subtotal_charge", "tax_amount", "total_billed")
            },
            "is_correction": self._any([False, False, True, None]),
            "correction_reason": self._any(
                [None, "", ' said "high",\r\nthen\rleft ', "\\N", "#é"]
            ),
        }

    def _codes(self) -> list[dict]:
        domain_codes = [
            ("ACCT_STATUS", "ACTIVE"),
            ("ACCT_STATUS", "INACTIVE"),
            ("ACCT_STATUS", "CLOSED"),
            ("ZONE", " "),
        ]
        domain_codes += [
            ("CUST_TYPE", "RESIDENTIAL"),
            ("CUST_TYPE", "INDUSTRIAL"),
            ("RATE_CLASS", "RESIDENTIAL"),
        ]
        rows = [
            code(
                n, *pair, is_active=self._any(FLAGS), display_order=self._any([None, n])
            )
            for n, pair in enumerate(domain_codes)
        ]
        labels = ["Plain", '{"a"', 'says "a":\n', ': then "', 'a "\n:']
        rows += [
            make_tariff(20 + n, *tariff, code_label=self._any(labels))
            for n, tariff in enumerate(TARIFFS.items())
        ]
        rows.append(
            make_tariff(40, "OLD", TARIFFS["HOME"], is_active=self._any([False, None]))
        )
        return [{**row, "updated_at": self._any(TIMESTAMPS)} for row in rows]

    def _watermarks(self) -> list[dict]:
        datasets = [
            "CUSTOMER_EXPORT",
            "CUSTOMER_ACCOUNT_EXPORT",
            "UTILITY_CUSTOMER",
            "CUSTOMER_CONTACT",
            "ENERGY_ACCOUNT",
        ]
        datasets += ["BILLING_ACCOUNT", "PREMISE", "METER", "CODE_VALUE"]
        watermark_keys = [
            *(("DAILY", name) for name in datasets),
            ("MONTHLY", "MONTHLY_USAGE_EXPORT"),
            ("INITIAL", "OTHER"),
        ]
        return [
            {
                "job_type": job_type,
                "table_name": table_name,
                "last_extracted_ts": self._any(
                    [utc_timestamp(14, 22), utc_timestamp(20), utc_timestamp(1, 23, 6)]
                ),
                "last_max_source_id": self._any([None, "C3", "M5", *EDGE_CASE_IDS]),
                "record_count": 7,
                "is_active": self._mostly(1, [0]),
                "created_at": utc_timestamp(1),
                "updated_at": utc_timestamp(1),
            }
            for job_type, table_name in self.random.sample(
                watermark_keys, len(watermark_keys) - 1
            )
        ]

    def _run(self, run_id: int) -> dict:
        duration = timedelta(
            days=self._any([0, 2]),
            microseconds=self._any([0, 4999, 5000, -5000, 61_234_567]),
        )
        return {
            "run_id": run_id,
            "job_name": "JOB",
            "job_type": self._any(["INITIAL", "DAILY", "MONTHLY", "daily"]),
            "status": self._any(["COMPLETED", "COMPLETED", "FAILED", "completed"]),
            "start_time": self._mostly(utc_timestamp(1), [None]),
            "end_time": self._mostly(utc_timestamp(1) + duration, [None]),
            "records_read": self._mostly(10, [11]),
            "records_inserted": 4,
            "records_updated": 2,
            "records_skipped": 1,
            "records_rejected": 3,
            "triggered_by": "TEST",
            "created_at": utc_timestamp(1),
            "updated_at": utc_timestamp(1),
            "error_summary": self._any(
                [
                    None,
                    "",
                    " ",
                    'a, "b"\nc',
                    "cr\ronly",
                    "crlf\r\n",
                    "\\",
                    '"',
                    "#",
                    "null",
                ]
            ),
        }

    def _figure(self, recon_id: int) -> dict:
        source_value = self._any(
            [
                None,
                "0",
                "10",
                "-10",
                "2000000",
                "3000000",
                "0.000001",
                "99999999999999.999999",
            ]
        )
        target_value = (
            None
            if source_value is None
            else Decimal(source_value) - Decimal(self._any(["0", "1", "3", "0.000001"]))
        )
        return {
            "recon_id": recon_id,
            "run_id": self.random.randrange(1, 90),
            "job_type": "DAILY",
            "entity_name": " T,1 ",
            "recon_metric": self._any(["COUNT", "COUNT", "TOTAL"]),
            "source_value": source_value,
            "target_value": self._mostly(target_value, [None, "11", "-99999999999999"]),
            "tolerance_pct": self._any([None, "0", "10", "-1"]),
            "recon_timestamp": utc_timestamp(1),
        }

    def _error(self, error_id: int, usage_ids: list[str]) -> dict:
        ids_by_entity = {
            "VW_DAILY_CUSTOMER_EXPORT": self.customers,
            "VW_DAILY_CUSTOMER_ACCOUNT_EXPORT": self.accounts,
            "VW_MONTHLY_USAGE_BILLING_EXPORT": usage_ids,
            "ELSEWHERE": self.customers,
        }
        entity = self._any(list(ids_by_entity))
        return {
            "error_id": error_id,
            "run_id": self._any([1, 1, 2, 30]),
            "job_name": "JOB",
            "step_name": "step",
            "source_entity": entity,
            "source_record_id": self._mostly(
                self._parent(ids_by_entity[entity]), [None, "UNKNOWN"]
            ),
            "error_code": self._any(["E1", "E2", "E3"]),
            "error_message": "text",
            "error_timestamp": self._any([utc_timestamp(1), utc_timestamp(2)]),
            "is_retryable": 0,
        }
