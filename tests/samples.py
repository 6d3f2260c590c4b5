"""Small test datasets and helpers. All data is synthetic, and the malformed lines are intentional."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tillroll.sources.exports import ENCODING, HEADER
from tillroll.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_SALE = {
    "invoiceno": "1000",
    "stockcode": "P1",
    "description": "RED MUG",
    "quantity": 1,
    "invoicedate": "1/2/2023 9:00",
    "unitprice": "2.50",
    "customerid": 7,
    "country": "Avalon",
    "data_ingestao": datetime(2023, 1, 3),
    "fonte_arquivos": "test",
}

WORKED_EXAMPLE = """\
1001,P10,,6,12/1/2010 8:26,2.50,101,United Kingdom
1001,P20,BLUE MUG,2,12/1/2010 8:26,4.00,101,United Kingdom
1001,P20,BLUE MUG,2,12/1/2010 8:26,4.00,101,United Kingdom
1002,P10,CAFÉ SIGN,3,12/2/2010 18:00,2.50,102,France
1002,P20,mug damaged,3,12/2/2010 18:00,4.00,102,France
1002,POST,POSTAGE,1,12/2/2010 18:00,18.00,102,France
1003,P20,BLUE MUG,1,12/1/2010 9:00,4.00,101,Germany
1004,P30,"TAG, 7"" RED",10,12/3/2010 10:00,1.00,,United Kingdom
1004,DOT,WEB POSTAGE,1,12/3/2010 10:00,5.00,,United Kingdom
C1005,P10,CAFÉ SIGN,-2,12/3/2010 11:00,2.50,101,United Kingdom
C1005,POST,POSTAGE,-1,12/3/2010 11:00,18.00,101,United Kingdom
C1006,AMAZONFEE,MARKET FEE,-1,12/3/2010 12:00,30.00,,United Kingdom
A1007,B,BAD DEBT,1,12/3/2010 13:00,-50.00,,United Kingdom
1008,P40,,-5,12/3/2010 14:00,0.00,,United Kingdom
1009,P30,"TAG, 7"" RED",6000,12/4/2010 9:00,0.50,103,Germany
1009,P10,NA,4,12/4/2010 9:00,2.50,,Germany""".splitlines()


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, using the declared schema of ``table_name``."""
    fields = [column.split(" ") for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_line_rows(overrides: list[dict]) -> list[dict]:
    """Build bronze lines in file order by applying each entry of ``overrides`` to ``DEFAULT_SALE``."""
    rows = [
        {"line_id": 10 * i, **DEFAULT_SALE, **override}
        for i, override in enumerate(overrides, start=1)
    ]
    return [
        {
            **row,
            "unitprice": (
                None if row["unitprice"] is None else Decimal(row["unitprice"])
            ),
        }
        for row in rows
    ]


def make_bronze_df(spark: SparkSession, overrides: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("invoice_lines", make_line_rows(overrides)),
        SCHEMAS["invoice_lines"],
    )


def make_wholesale_df(
    spark: SparkSession, products: int, wholesalers: int, own_buyers: int
) -> DataFrame:
    """Build one invoice per customer: wholesalers buy every product, and other customers buy one product pair."""
    product_id = col("id") % products
    buyer_index = expr(f"id div {products}")
    customer_id = when(buyer_index < wholesalers, buyer_index).otherwise(
        buyer_index * products + product_id - product_id % 2
    )
    return spark.range(products * (wholesalers + own_buyers)).select(
        col("id").alias("line_id"),
        customer_id.cast("string").alias("invoiceno"),
        product_id.cast("string").alias("stockcode"),
        lit(1).alias("quantity"),
        lit(1).alias("unitprice"),
        customer_id.alias("customerid"),
    )


def format_invoice_time(timestamp: datetime) -> str:
    """Format a timestamp as it appears in the CSV exports."""
    return f"{timestamp.month}/{timestamp.day}/{timestamp.year} {timestamp.hour}:{timestamp.minute:02}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_export(path: Path, lines: list[str], line_end: str = "\n") -> str:
    """Write a CSV export and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(line + line_end for line in [HEADER, *lines]).encode(ENCODING)
    )
    return str(path.parent)


def write_data_dir(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every source table as Parquet and return the directory. Tables missing from ``tables`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_lines(seed: int = 1, num_rows: int = 900) -> list[dict]:
    """Generate lines with nulls, ties, near-duplicates and late arrivals. A third form a single duplicate group."""
    rng = random.Random(seed)
    edge_values = {
        "invoiceno": [None, "", "c5", "C", "A9", " C1"],
        "stockcode": [
            None,
            "",
            "POST",
            "post",
            "POST ",
            "DOT",
            "C2",
            "AMAZONFEE",
            "É",
            "\U0001f381",
            "Ａ",
        ],
        "description": [
            None,
            None,
            "",
            " ",
            "broken",
            "SHARED NAME",
            "CRÈME \U0001f381",
            "X" * 600,
        ],
        "quantity": [None, 0, -3, 500, 5000, 5001, -9000, 3_000_000_000],
        "invoicedate": [
            None,
            "",
            "2/30/2023 9:00",
            "3/12/2023 2:30",
            "03/12/2023 02:30",
            "11/5/2023 1:30",
            "1/2/2023 24:00",
            " 1/2/2023 9:00",
            "1/2/2023 9:00\n",
            "1/2/23 9:00",
            "1/2/2023 9:00:00",
            "13/1/2023 9:00",
            "1/2/0000 9:00",
        ],
        "unitprice": [None, "0", "-4.2", "0.005", "0.0001", "1.005", "99999.9999"],
        "customerid": [None, None, 0, -1, 9_000_000_001],
        "country": [None, "", "avalon", "Avalon ", "Côte"],
    }
    overrides = []
    while len(overrides) < num_rows * 2 // 3:
        timestamp = datetime(2023, 1, 2) + timedelta(
            days=rng.choice([0, 1, 2, 30, 69, 150, 300, 305, 309])
        )
        timestamp += timedelta(hours=rng.choice([0, 9, 23]))
        is_cancelled = rng.random() < 0.25
        invoice = {
            "invoiceno": f"{'C' * is_cancelled}{rng.randrange(70)}",
            "invoicedate": format_invoice_time(timestamp),
            "customerid": rng.choice([7, 7, None, *range(16)]),
            "country": rng.choice(["Avalon", "Avalon", "Brill"]),
            "data_ingestao": timestamp.replace(hour=2, minute=30)
            + timedelta(days=rng.choice([0, 1, 1, 2, 7, 9])),
        }
        for product_id in rng.choices(range(7), k=rng.randint(1, 12)):
            line = invoice | {
                "stockcode": f"P{product_id}",
                "description": f"THING {product_id + (rng.random() < 0.01)}",
                "quantity": rng.choice([1, 2, 2, 6, 12]) * (-1 if is_cancelled else 1),
                "unitprice": rng.choice(["0.1", "0.3", "0.6", "2.5"]),
            }
            overrides.append(
                line
                | {
                    name: rng.choice(values)
                    for name, values in edge_values.items()
                    if rng.random() < 0.08
                }
            )
    overrides += [{}] * (num_rows // 3)
    rng.shuffle(overrides)
    rows = make_line_rows(overrides)
    rng.shuffle(rows)
    return rows


def make_edge_case_tables() -> dict[str, list]:
    return {
        "invoice_lines": make_edge_case_lines(),
        "invoice_csv": _make_edge_case_exports(),
        "run_log": _make_edge_case_log(),
        "run_log_csv": list(enumerate(_EDGE_CASE_LOG_LINES)),
        **_make_edge_case_star_schema(),
    }


_EDGE_CASE_LOG_LINES = [
    "2023-01-02 00:49:41.115803,bronze,sucesso,7.94,2",
    "2023-01-02 00:49:41,bronze,Sucesso,1,2",
    "2023-01-02 00:49:41,gold,falha,,",
    "not a time,,sucesso ,.5,many",
    ",,,,",
    "",
    "2023-01-02 00:49:41,gol",
    "2023-01-02 00:49:41,load,sucesso,NaN,2",
    "2023-01-02 00:49:41,load,sucesso,1d,2",
    "2023-01-02 00:49:41,load,sucesso,1,22023-01-02 00:49:42,load,sucesso,1,2",
]


def _make_edge_case_exports() -> list[tuple]:
    edge_case_lines = [
        "",
        HEADER,
        ",,,,,,,",
        '"","NA",none," 1",x,1,1,A',
        '1,"P\\","a ""b"", c",+5,never,.5,30412.0, Côte ',
        '1,P,9" PLATE,-0,1/2/2023 9:00,1e2,"9000000001",#N/A',
        '1,P,"TRAY, OV',
        '1,P,x,1,t,1,1,"open',
        '1,P,"a"b,1,t,1,1,A',
        "1,P,x,1,t,1,1",
        "1,P,x,y,1,t,1,1,A",
        "1,P,x,1.0,t,1,1,A",
        "1,P,x,9223372036854775808,t,1,1,A",
        "1,P,x,1,t,£1,1,A",
        "1,P,x,1,t,100000000000000,1,A",
        "1,P,x,1,t,1,1.5,A",
        "\r",
        "1,P,x,1,t,1,1,A\r",
        '1,P,a\rb,1,"c\rd",1,1,A',
    ]
    exports = {
        "b 2+2=4%.csv": [HEADER, *edge_case_lines],
        "a.csv": [HEADER, *WORKED_EXAMPLE],
        "only header.csv": [HEADER],
        "_no header.csv": WORKED_EXAMPLE[:2],
        "blank first.csv": ["", *WORKED_EXAMPLE[:2]],
        "windows header.csv": [f"{HEADER}\r", WORKED_EXAMPLE[0]],
        "q._COPYING_": [HEADER, WORKED_EXAMPLE[1]],
        "": [HEADER, WORKED_EXAMPLE[2]],
        "a.csv (2)": [HEADER, WORKED_EXAMPLE[3]],
    }
    return [
        (line_no * 10 + file_no, name, line.encode(ENCODING))
        for file_no, (name, lines) in enumerate(exports.items())
        for line_no, line in reversed(list(enumerate(lines)))
    ]


def _make_edge_case_log() -> list[tuple]:
    rng = random.Random(2)
    return [
        (
            datetime(2023, 2, 10)
            + timedelta(days=5 * rng.randrange(20), minutes=rng.choice([0, 150, 1439])),
            rng.choice(["bronze", "bronze", "gold", None]),
            rng.choice(["sucesso"] * 5 + ["falha", "Sucesso", None]),
            rng.choice(
                [
                    1.0,
                    2.5,
                    4.0,
                    1000.0,
                    0.0,
                    -1.0,
                    None,
                    float("nan"),
                    float("inf"),
                    float("-inf"),
                ]
            ),
            rng.choice([5, None]),
        )
        for _ in range(300)
    ]


def _make_edge_case_star_schema() -> dict[str, list]:
    def make_fact(
        quantity=1, price="1", total="1", transaction_type="Sale", **overrides
    ):
        measures = {
            "quantity": quantity,
            "unitprice": price and Decimal(price),
            "total_value": total and Decimal(total),
        }
        keys = {
            "invoiceno": "1",
            "stockcode": "P1",
            "customerid": "7.0",
            "dateid": 1,
            "countryid": 1,
        }
        return {**keys, **measures, "transactiontype": transaction_type, **overrides}

    monday = (datetime(2023, 1, 2, 9), 2023, 1, 2, "Monday", 9)
    return {
        "prior_country": [
            (1, "Avalon"),
            (1, "Avalon"),
            (4, "Avalon"),
            (2, None),
            (3, "é" * 100),
            (5, "é" * 101),
        ],
        "prior_date": [
            (1, *monday),
            (1, *monday),
            (7, *monday),
            (3, None, None, None, None, None, None),
        ],
        "prior_customer": [
            ("7.0", 1),
            ("7.0", 2),
            ("Unknown", None),
            ("8.0", 99),
            ("9" * 51, 99),
        ],
        "prior_product": [
            ("P1", "OLD"),
            ("P1", "ELDER"),
            ("P2", None),
            (None, "x" * 501),
            ("P3", "THING 3"),
            ("Z", "Z"),
        ],
        "prior_fact": [
            make_fact(),
            make_fact(),
            make_fact(
                price="1.005",
                total="-1.005",
                transaction_type="Cancellation",
                countryid=4,
                dateid=7,
            ),
            make_fact(
                transaction_type="Fee", customerid=None, countryid=None, dateid=3
            ),
            make_fact(
                transaction_type="sale",
                customerid="nan",
                countryid=77,
                dateid=88,
                stockcode="gone",
            ),
            make_fact(
                quantity=2**31 - 1,
                price="99999999.9949",
                total="9999999999.9949",
                invoiceno="\U0001f381" * 50,
            ),
            make_fact(quantity=-(2**31)),
            make_fact(quantity=2**31),
            make_fact(price="99999999.995"),
            make_fact(total="-9999999999.995"),
            make_fact(invoiceno="1" + " " * 50),
            make_fact(transaction_type="x" * 21),
            make_fact(
                quantity=None,
                price=None,
                total=None,
                invoiceno=None,
                stockcode=None,
                dateid=None,
            ),
        ],
    }
