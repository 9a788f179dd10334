"""Generate small tables of edge-case rows. All of it, including the corrupted text, is synthetic test data."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tabwright.queries.data import SCHEMAS

NAN, INF = float("nan"), float("inf")
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, -0.0, 0.0, -1.0, -1e-6, -9.0, 1e6]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        "nan",
        " x",
        "X",
        "x",
        "a.b",
        "back`tick",
        'say "hi", ok',
        "{x}",
        "#x",
        '\\"',
        "a\0b",
        "z" * 900,
    ),
    *(
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{GRINNING FACE}",
        "\ufeffx",
    ),
    *("two\r\nlines", "${spark.master}", "it's"),
]
MODELS = ["birch", "oak", "pine"]
START_TIME = datetime(2024, 2, 28, 23, 0)

VALID_LINE = "7,20,female,law,3.5,80,yes,7,good,tutor,low,easy,55.5"
EDGE_CASE_LINES = [
    None,
    "",
    " ",
    VALID_LINE + ",",
    VALID_LINE + "\n",
    VALID_LINE.removesuffix(",55.5"),
    '"8","21","fe""male","a,b","1e1",".5","","7.","NA","two\nlines","None"," x ","+3"',
    "9,,,,,,,,,,,,",
    ",,,,,,,,,,,,",
    *(
        VALID_LINE.replace("law", course)
        for course in ['la"w', '"law', '"law"s', '""', '"' + 'x""' * 9000 + '"']
    ),
    *(
        VALID_LINE.replace("3.5", hours)
        for hours in ['"3,5"', "35%", " 3", "1e999", "inf", "0x10", "3d", ".", "1_0"]
    ),
    *(
        key + VALID_LINE[1:]
        for key in [
            "9223372036854775807",
            "9223372036854775808",
            "+0011",
            "1.0",
            "\N{ARABIC-INDIC DIGIT SEVEN}",
            "null",
        ]
    ),
]


def write_edge_case_tables(output_dir):
    for name, rows in _EdgeCaseRowGenerator().tables().items():
        fields = [
            (field.split()[0], ARROW_TYPES[field.split()[1]])
            for field in SCHEMAS[name].split(",")
        ]
        pq.write_table(
            pa.table(list(zip(*rows, strict=True)), schema=pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )


class _EdgeCaseRowGenerator(random.Random):
    def __init__(self):
        super().__init__(7)

    def tables(self):
        return {
            "exam_train": [
                (*self.exam(3 * key - 50), self.number(0, 100)) for key in range(300)
            ],
            "exam_test": [self.exam(key) for key in range(1000, 1080)],
            "exam_template": [(key, 0.0) for key in range(1085, 1004, -1)],
            "loan_train": [
                (
                    *self.loan(3 * key - 50),
                    self.choice([1.0] * 9 + [0.0, 0.0, -0.0, None, NAN, 2.0]),
                )
                for key in range(300)
            ],
            "loan_test": [self.loan(key) for key in range(1000, 1080)],
            "loan_template": [(key, 0.0) for key in range(1085, 1004, -1)],
            "exam_predictions": self.repeated(self.predictions()),
            "loan_scores": self.repeated(self.scores()),
            "feature_importances": self.repeated(self.importances()),
            "learning_curves": self.repeated(self.curves()),
            "parameter_files": self.repeated(self.saves()),
            "exam_csv_lines": self.repeated(self.lines()),
        }

    def repeated(self, rows):
        """Return the rows shuffled, with added duplicates and skew: one row makes up about a third of the result."""
        rows = list(rows)
        rows += self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        self.shuffle(rows)
        return rows

    def number(self, low, high, digits=1):
        return (
            self.choice(EDGE_CASE_NUMBERS)
            if self.random() < 0.12
            else round(self.uniform(low, high), digits)
        )

    def text(self, *valid_values):
        return self.choice(EDGE_CASE_TEXTS if self.random() < 0.1 else valid_values)

    def exam(self, key):
        """Generate an exam row. Training rows have constant or null age and null or NaN sleep hours; test rows vary both."""
        age, sleep_hours = (
            (self.choice([20, None]), self.choice([None, NAN]))
            if key < 1000
            else (self.randint(17, 30), self.number(4, 9))
        )
        return (
            *(
                key,
                age,
                self.text("female", "male"),
                self.text("law", "art"),
                self.number(0, 9),
                self.number(40, 100),
            ),
            *(
                self.text("yes", "yes", "no"),
                sleep_hours,
                self.text("poor", "average", "good"),
                self.text("tutor", "solo"),
            ),
            *(self.text("low", "medium", "high"), None),
        )

    def loan(self, key):
        return (
            *(
                key,
                self.number(1e4, 9e4),
                self.number(0, 1, 2),
                self.choice([None, 0, 999, *range(500, 800, 20)]),
            ),
            *(
                self.number(500, 9000, -2),
                self.number(3, 20),
                self.text("Female", "Male"),
                self.text("Single"),
            ),
            *(
                self.text("PhD", "Bachelor's"),
                self.text("Salaried", "On_leave"),
                self.text("Car", "leave_Car"),
            ),
            self.text("A1", "C3", "G5"),
        )

    def predictions(self):
        keys = [
            (3 * key - 50, fold)
            for key in range(320)
            for fold in self.sample(range(1, 6), self.choice([1, 1, 2]))
        ]
        keys += [
            (key, fold)
            for key in range(1000, 1080)
            for fold in self.sample(range(1, 6), self.randint(1, 5))
        ]
        return [
            (
                *key,
                self.number(0, 100, 0),
                self.number(0, 100, 0),
                self.number(40, 60, 0),
            )
            for key in keys
        ]

    def scores(self):
        runs = {
            1: (MODELS, 320),
            2: ([*MODELS, "Oak", ""], 40),
            3: (["oak"], 30),
            4: (MODELS, 1),
            5: (MODELS, 4),
            6: (MODELS, 30),
        }
        for run, (models, n_loans) in runs.items():
            for key in range(n_loans):
                for model in models:
                    score = (
                        0.7
                        if (run, model) == (6, "pine")
                        else self.choice([self.number(0, 1), self.number(0, 1, 3)])
                    )
                    yield run, model, 3 * key - 50, score, START_TIME + timedelta(
                        minutes=self.randint(0, 4000)
                    )
        yield 1, "knows no labelled loan", -999, 0.5, START_TIME

    def importances(self):
        feature_names = [
            "age",
            "a_x_b",
            "a_div_b",
            "duration",
            "course_freq",
            "gender_encoded",
            "gender",
            "NA",
            "a\r\nb",
            "c\\",
            "\r",
        ]
        feature_names += [text for text in EDGE_CASE_TEXTS if text is not None] + [
            f"feature_{index}" for index in range(20)
        ]
        for run in range(8):
            for model in self.sample([*MODELS, "Oak", "", "a/b=c"], self.randint(1, 3)):
                for feature in self.choices(feature_names, k=self.choice([1, 25, 90])):
                    yield run, model, feature, (
                        0.0 if run == 5 else self.number(0, 0.3)
                    ), self.number(0, 1, 17)

    def curves(self):
        for iteration in self.sample(range(1, 25_000), 3000):
            yield 0, iteration, 1.0, 1 - min(iteration, 20_040) / 1e5
        for fit_id in range(1, 8):
            for iteration in self.sample(range(1, 500), self.choice([1, 12, 400])):
                yield fit_id, iteration, 1.0, self.number(0, 9) if fit_id < 7 else NAN

    def saves(self):
        for save_id in range(60):
            hyperparameters = {
                "depth": self.randint(3, 9),
                "rate": self.random() / 1e5,
                "text": "5",
                "none": None,
                "on": True,
                "list": [1],
            }
            document = {
                "timestamp": self.choice(
                    ["2024-02-29 10:00:00"] * 4
                    + [
                        "2024-03-01 00:00:00",
                        "2023-02-29 10:00:00",
                        "2024-3-1 1:0:0",
                        5,
                    ]
                ),
                "hyperparameters": {
                    model: self.choice([hyperparameters] * 8 + [{}, "{}", None])
                    for model in self.sample(["oak", "Oak", "a b"], 2)
                },
                "additional_info": self.choice(
                    [
                        None,
                        {"cv_scores": {"oak": {"mean": 0.5}, "Oak": {"mean": "0.5"}}},
                    ]
                ),
            }
            text = json.dumps(document)
            malformed_texts = [
                None,
                "",
                text[:-9],
                text + "}",
                f"[{text}]",
                f"<<<<<<<\n{text}",
            ]
            yield save_id, f"trial-{save_id % 9}", self.choice(
                [text] * 9 + malformed_texts
            )

    def lines(self):
        for file_id in range(3):
            valid_lines = [
                VALID_LINE.replace(
                    "7,20", f"{self.randint(1, 30)},{self.randint(17, 30)}"
                )
                for _ in range(25)
            ]
            for line_number, line in enumerate(
                [
                    "\ufeffid,age",
                    *valid_lines,
                    *(EDGE_CASE_LINES if file_id == 1 else ["5" + ",NA" * 12]),
                ],
                1,
            ):
                yield file_id, line_number, START_TIME - timedelta(
                    days=file_id // 2
                ), line
