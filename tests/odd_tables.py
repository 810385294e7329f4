"""Small input tables covering edge cases and malformed records.

All text, including the deliberately corrupted bytes and JSON, is synthetic test data.
"""

import datetime
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.sources.schemas import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

WORDS_BY_POS = {
    "NOUN": "mill mills wheel cart art water stone river café straße οδος i\u0307z 測網 void plus minus twin clone don't",
    "PROPN": "avon leeds",
    "ADJ": "old big wet",
    "VERB": "turns grinding",
    "NUM": "7 1.5",
    "ADV": "slowly",
    "DET": "the a",
    "ADP": "of on",
    "CCONJ": "and",
    "PRON": "'s",
}
EDGE_CASE_WORDS = (
    "Mill MILL mill, (mill wheel) (old) [7] ]x[ “big stone” \"cart art\" 'a b' \" ' don't ... - 😀 𝒳 unlisted"
    " relational relate grinds CAFÉ cafe\u0301 STRASSE ΟΔΟΣ İz \ufeffmill wa\u200bter nul\x00l back\\slash ｍ"
    " http://a.example/x. seehttps://b.example http:// HTTP://C.EXAMPLE {mill} 100%"
).split(" ")
SEPARATORS = [" "] * 30 + [". "] * 4
SEPARATORS += [
    "\n",
    "\r\n",
    ".\n",
    ".. ",
    " . ",
    "\t",
    "\xa0",
    "\u2028",
    "\x1c",
    "\x1f",
    ".\u3000",
    "? ",
]

# Requests that each get a single fixed event instead of random ones.
FIXED_OUTCOMES = {
    "abstracts-x-y": "succeeded",
    "abstracts--": "succeeded",
    "worth-a-retry": "failed",
}


def moment(day, second=0):
    return datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        days=day, seconds=second
    )


def write_table(path, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        write_table(f"{data_dir}/{name}.parquet", name, rows)
    return str(data_dir)


class EdgeCaseTables:
    """Generate edge-case rows, with one method per input table."""

    def __init__(self, seed=0):
        self._seed = seed
        self._random = random.Random(seed)
        self._words = " ".join(WORDS_BY_POS.values()).split()

    def all(self):
        return {name: getattr(self, name)() for name in SCHEMAS}

    def _word(self):
        return self._random.choice(
            EDGE_CASE_WORDS if self._random.random() < 0.25 else self._words
        )

    def _phrase(self):
        return " ".join(
            self._word() for _ in range(self._random.choice([1, 1, 2, 2, 3, 4]))
        )

    def _text(self, max_words=30):
        return "".join(
            self._word() + self._random.choice(SEPARATORS)
            for _ in range(self._random.randint(1, max_words))
        )

    def _sometimes(self, default, *alternatives):
        return (
            default
            if self._random.random() < 0.8
            else self._random.choice(alternatives)
        )

    def word_model(self):
        rng = np.random.default_rng(self._seed)
        topics = rng.normal(size=(5, 32))
        vectors = {
            word: topics[index % 5] + rng.normal(size=32)
            for index, word in enumerate(self._words)
        }
        vectors.update(void=np.zeros(32), minus=-vectors["plus"], clone=vectors["twin"])
        tags = {
            word: tag for tag, words in WORDS_BY_POS.items() for word in words.split()
        }
        return [
            (word, tags[word], ((vector * 1024).round() / 1024).tolist())
            for word, vector in vectors.items()
        ]

    def text_objects(self):
        long_context = " ".join(self._random.choice(self._words) for _ in range(300))
        texts = [
            None,
            "",
            " ",
            ".",
            "..",
            ". .\n.",
            "plus minus",
            "void",
            "the of",
            "mill",
            "x" * 1500 + " mill",
        ]
        texts += [
            long_context + ". old mill",
            self._text(900),
            "twin. clone. twin clone",
            "7 " * 255 + ". a. b",
        ]
        objects = {
            f"abstracts/documents/id=a{i}/text.txt": text
            for i, text in enumerate(texts)
        }
        names = [
            "é.txt",
            "Z z.txt",
            "sub/a.txt",
            "😀",
            "ｍ",
            "line\nbreak",
            *(f"{n}.txt" for n in range(17)),
        ]
        objects.update(
            {f"web-notes/documents/id=big/{name}": self._text() for name in names}
        )
        objects.update(
            {
                f"dossiers/documents/id=d{size}/{n}": self._text()
                for size in (3, 4, 5)
                for n in range(size)
            }
        )
        objects.update(
            {
                f"dossiers/documents/id=copies/{n}": "The old mill wheel turns."
                for n in range(5)
            }
        )
        bad_keys = "top /documents/id=1/a d/documents/id=/a d/documents/id=1/ d/documents/id=é/a d/Documents/id=1/a"
        objects.update(
            {key: self._text() for key in (*bad_keys.split(), "x/d/documents/id=1/a")}
        )
        return [
            (key, text, moment(day)) for day, (key, text) in enumerate(objects.items())
        ]

    def source_texts(self):
        feb_ms = 1738368000000
        jul_ms = 1751328000000
        rows = []
        for i in range(160):
            timestamp_ms = self._random.randrange(1735689600000, jul_ms)
            rows.append(
                (
                    self._sometimes(i, 1, 2, -5),
                    self._sometimes("hot", "cold", "", "Hot"),
                    self._sometimes(
                        self._text(14),
                        None,
                        "",
                        "plus",
                        "minus water. plus",
                        "plus plus minus",
                    ),
                    self._sometimes(
                        timestamp_ms,
                        None,
                        0,
                        -1,
                        1738368000,
                        feb_ms,
                        feb_ms - 1,
                        jul_ms,
                        jul_ms - 1,
                    ),
                    self._sometimes("en", None, "EN", "de", "en ", "😀😀"),
                    self._sometimes("", None, "US", "null"),
                    self._random.randrange(4),
                    moment(self._random.randrange(3)),
                )
            )
        return rows + rows[:9] + rows[3:4] * 12

    def _tags(self):
        return ["web-notes-big"] * 5 + [
            "dossiers-d3",
            "dossiers-d4",
            "abstracts-a12",
            "abstracts-a1",
            "other-x",
        ]

    def gold_objects(self):
        def make_phrase():
            return self._sometimes(
                self._phrase().lower(), self._phrase(), None, "", " mill ", "a"
            )

        def make_body(num_phrases):
            phrases = [make_phrase() for _ in range(num_phrases)]
            return json.dumps(
                {
                    "document_id": self._random.choice([1, "1", None, {"a": []}]),
                    "keyphrases": phrases,
                }
            )

        nested_phrases = [
            "old mill",
            "mill",
            "old mill",
            "l",
            " ".join(self._words[:13]),
        ]
        bodies = [(tag, make_body(9)) for tag in self._tags()[1:]] + [
            ("dossiers-d5", make_body(3))
        ]
        bodies += [("web-notes-big", json.dumps({"keyphrases": nested_phrases * 2}))]
        invalid = [
            None,
            "",
            "null",
            "[]",
            '[{"keyphrases": ["a"]}]',
            '{"keyphrases": ["a"',
            '{"keyphrases": ["a"]} x',
        ]
        invalid += [
            '{"keyphrases": ["a"]}{}',
            '{"keyphrases": ["a"]},{}',
            "{'keyphrases': ['a']}",
            "{}",
        ]
        invalid += [
            json.dumps({"keyphrases": v})
            for v in (None, "a", ["a", 1], ["a", ["b"]], [True], {"a": "b"}, [])
        ]
        valid = [
            ' \n{"Keyphrases": 1, "keyphrases": ["caf\\u00e9", "\\ud83d\\ude00", "7"], "broken": 1}\n'
        ]
        bodies += [("dossiers-d3", body) for body in invalid + valid]
        keys = [
            "{0}/keyphrases/id={2}/{3}.json".format(*tag.rpartition("-"), n)
            for n, (tag, _) in enumerate(bodies)
        ]
        rows = [(key, text, moment(0)) for key, (_, text) in zip(keys, bodies)]
        return rows + [
            (key, make_body(2), moment(0))
            for key in ("d/keyphrases/x.json", "d/documents/id=1/x.json")
        ]

    def stored_keyphrases(self):
        rows = []
        for _ in range(260):
            run = self._random.randrange(4)
            phrase = self._sometimes(
                self._phrase(),
                None,
                "",
                " ",
                "(old mill)",
                "old mill, old mill",
                '"a" "b"x',
            )
            score = self._sometimes(
                round(self._random.gauss(-2, 1), 1),
                None,
                NAN,
                INFINITY,
                -INFINITY,
                0.0,
                -0.0,
            )
            epoch = self._sometimes(1743465598 + run, 1743465600)
            rows.append(
                (
                    self._random.choice([*self._tags(), "", "feed"]),
                    f"{run}.gz",
                    phrase,
                    score,
                    epoch,
                )
            )
        long_phrases = [
            ("web-notes-big", "0.gz", " ".join(self._words[n : n + 12]), 5.0, 1)
            for n in (0, 3)
        ]
        missing_phrases = [
            ("only-empty", "0.gz", "", 1.0, 1),
            ("only-null", "0.gz", None, 1.0, 1),
        ]
        return rows + rows[:12] + long_phrases + missing_phrases

    def _partials(self, corpus):
        rng = random.Random(corpus)
        phrases = [
            " ".join(
                rng.choices(self._words + ["Mill", "unlisted"], k=rng.randint(2, 4))
            )
            for _ in range(130)
        ]
        phrases = phrases[: {"large": 130, "small": 12, "faulty": 40}[corpus]]
        words = sorted({word for phrase in phrases for word in phrase.split()})
        return [
            (corpus, f"{n}.gz", len(ngram.split()), ngram)
            for ngram in words + phrases
            for n in range(rng.randint(1, 2))
        ]

    def _written(self):
        return moment(90, self._random.randint(-2, 1))

    def freq_partials(self):
        rows = [
            (*key, self._random.randint(*((5, 9) if key[2] == 1 else (1, 2))))
            for key in self._sound()
        ]
        rows += [
            (*key, self._sometimes(self._random.randint(1, 4), None, 0, -1))
            for key in self._partials("faulty")
        ]
        rows += [("lone", "0.gz", 1, "mill", 2**31 - 1)] * 3 + [
            ("uncontributed", "0.gz", 1, "mill", 1)
        ]
        rows += [("faulty", "0.gz", *key, 1) for key in self._odd_ngrams()]
        return [(*row, self._written()) for row in rows]

    def contrib_partials(self):
        rows = [
            (*key, self._random.choice([0.25, 0.5, self._random.random()]))
            for key in self._sound()
        ]
        rows += [
            (*key, self._sometimes(0.5, None, 0.0, -0.5, NAN, INFINITY))
            for key in self._partials("faulty")
        ]
        rows += [
            ("lone", "0.gz", 1, "mill", 0.5),
            ("uncounted", "0.gz", 2, "old mill", 0.5),
        ]
        rows += [("faulty", "0.gz", *key, 0.5) for key in self._odd_ngrams()]
        return [(*row, self._written()) for row in rows]

    def _sound(self):
        return self._partials("large") + self._partials("small")

    def _odd_ngrams(self):
        wrong_lengths = [
            (0, "mill"),
            (-1, "mill"),
            (3, "mill"),
            (1, "old mill"),
            (7, "old\xa0mill"),
        ]
        return [(1, None), (1, ""), (2, " "), *wrong_lengths]

    def token_rows(self):
        tokens = "mill Mill old İz -LRB- -RRB- -LSB- -lrb- a-LRB-RRB- `` '' . , ... ( ) $ # % n't 's 'S".split()
        tokens += [None, "", " ", "a b", "mill,"]
        rows = [
            (
                self._sometimes(str(i), None, "1", "", "a/b=c"),
                self._random.choice(["papers", "indexed", "crowd", "crowd", "Crowd"]),
                self._sometimes(self._random.choices(tokens, k=12), None, [], [None]),
                self._sometimes([self._phrase(), "a", "a"], None, [], [None, ""]),
            )
            for i in range(60)
        ]
        return rows + rows[:5]

    def article_rows(self):
        def make_text():
            return self._sometimes(self._text(6), None, "")

        ids = self._random.sample(range(-50, 500), 40)
        articles = [
            (
                i,
                self._sometimes("press", "web", "Press"),
                make_text(),
                make_text(),
                make_text(),
            )
            for i in ids
        ]
        return [
            (*article, self._sometimes(["a", "a"], None, [], [None]))
            for article in articles
        ]

    def dataset_files(self):
        contents = [
            b"",
            b"\xef\xbb\xbfa b\r\nc\rd\n\r",
            b"a \xff b",
            b"\xed\xa0\x80 b",
            b"\xc0\xaf x",
        ]
        contents.append(self._text(60).encode())
        files = {
            fmt % n: data
            for fmt in ("docs/v1.%d x.txt", "keys/v1.%d x.key")
            for n, data in enumerate(contents)
        }
        files.update(
            dict.fromkeys(
                [
                    "docs/.txt",
                    "docs/a/b.txt",
                    "keys/a.KEY",
                    "docs/a.txt\n",
                    "topics/.json",
                ],
                b"a b",
            )
        )
        topics = [
            {
                "t1": {
                    "documents": {"a": "first", "b": "kept", "c": None},
                    "keyphrases": ["old"],
                },
                "t2": {},
            },
            {
                "t1": {
                    "documents": {"a": "second", "b": None},
                    "keyphrases": ["new", None, ""],
                    "extra": 1,
                }
            },
            {
                "t2": {"documents": {"": ""}, "keyphrases": ["x"]},
                "": {"documents": {"é": "\n"}, "keyphrases": None},
            },
            {"t2": {"documents": None}},
            {},
        ]
        valid = {"documents": {"a": "never"}}
        invalid = [
            1,
            None,
            [],
            {"documents": ["a"]},
            {"documents": {"a": 1}},
            {"keyphrases": "a"},
            {"keyphrases": [1]},
        ]
        topics += [{"t1": valid, "t9": topic} for topic in invalid]
        texts = [
            json.dumps(content, indent=n % 2 or None)
            for n, content in enumerate(topics)
        ]
        texts += [
            json.dumps({"t1": valid})[:-1],
            json.dumps({"t1": valid}) + "]",
            json.dumps([{"t1": valid}]),
            "",
        ]
        files.update(
            {f"topics/{n:02d}.json": text.encode() for n, text in enumerate(texts)}
        )
        files["topics/bytes.json"] = b'{"t1": {"documents": {"a": "\xff"}}}'
        return [
            (path, content, moment(n // 2))
            for n, (path, content) in enumerate(files.items())
        ]

    def corpus_requests(self):
        by_prefix = {"SourcePrefix": "web-notes/documents/id=big/"}
        by_table = {"SourceTable": "hot"}
        variants = [
            *(
                {"SourcePrefix": prefix}
                for prefix in ("dossiers/documents/id=d", "d", "top", "topx", "%", "")
            ),
            *(
                {**by_prefix, "DistanceMetric": m, "DistanceThreshold": t}
                for m, t in (("l1", "3"), ("l2", 0.9), ("L2", 1))
            ),
            *(
                {**by_prefix, "PosPattern": v}
                for v in (
                    "(ADJ)?NOUN",
                    "^(NOUN",
                    "NOUN(?!$)",
                    "(?i)det.*noun$",
                    "x*",
                    7,
                )
            ),
            *(
                {**by_prefix, "TopK": v}
                for v in (0, 1, "3", None, "many", 2.5, True, 2**31, 2000, " 3", [3])
            ),
            *({**by_prefix, "MaxLength": v} for v in (1, 2, "12", 2**31 - 1)),
            *(
                {**by_prefix, "DistanceThreshold": v}
                for v in (0, -1, 2.5, "0,3", "NaN", "1e-1", "1e999")
            ),
            *(
                {**by_table, "LanguageCode": v}
                for v in ("en", "de", "eng", "😀😀", None)
            ),
            *({**by_table, "CountryCode": v} for v in ("US", "U")),
            *(
                {**by_table, "StartTimestamp": v, "EndTimestamp": 1751328000}
                for v in (-1, "1738368000", 1738368000000)
            ),
            {**by_table, **by_prefix, "Tag": "shared", "Category": 1},
            {**by_table, "Tag": "shared", "topk": "ignored"},
        ]
        names = [
            "abstracts-a12",
            "abstracts-",
            "dossiers-d3",
            "web-notes-big",
            "plain",
            "",
            "-x",
            "Abstracts-a1",
        ]
        bodies = [
            json.dumps({"CorpusName": self._random.choice(names), **variant})
            for variant in variants
        ]
        bodies += [
            None,
            "",
            "[]",
            "7",
            '{"CorpusName": "a"',
            '{"CorpusName": "a"} x',
            '{"CorpusName": 5}',
        ]
        bodies.append(json.dumps(by_prefix))
        rows = [
            (f"c{i}", moment(170 + i % 5, 0.75), body) for i, body in enumerate(bodies)
        ]
        return rows + [
            (name, moment(175), json.dumps({"CorpusName": name, **by_table}))
            for name in FIXED_OUTCOMES
        ]

    def corpus_events(self):
        kinds = [
            "succeeded",
            "succeeded",
            "failed",
            "delete_requested",
            "delete_done",
            "FAILED",
        ]
        ids = [
            self._sometimes(f"c{self._random.randrange(64)}", None, "c0", "c1")
            for _ in range(220)
        ]
        rows = [
            (n, id_, self._random.choice(kinds), moment(self._random.randrange(9)))
            for n, id_ in enumerate(ids)
        ]
        rows += [
            (-i, name, kind, moment(0))
            for i, (name, kind) in enumerate(FIXED_OUTCOMES.items(), 1)
        ]
        return rows + rows[::7]
