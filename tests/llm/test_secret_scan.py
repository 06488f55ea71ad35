"""Tests for secret scanning against a Python regex reference. All keys and passwords here are fake."""

import random
import re
import time
from string import ascii_letters, digits

import pytest

from farewell.llm import jobs
from tests.llm.support import create_documents_df, read_rows, sha256

PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
TEXTS = [
    '😀é PassWord\' :  "hunter22" and API_KEY=short, apikey=longer.1 toKen=abcdefg',
    "token=token: abcdefgh secret\t=abcdefgh",
    f"token = '{'0a' * 12}' {'0a' * 11}b x{'f' * 30}G",
    f"secret:AKIA{'7' * 24} AKIA{'A' * 15} AKIAAKIA{'B' * 12}",
    " ".join(f"passwd={n:0{1 + n % 30}x}" for n in range(3_000)),
]
NON_SECRET_TEXT = """
    AbstractSingletonProxyFactoryBean QWidgetWindowPrivateHelper kCFStringEncodingUTF16 x86_64-unknown-linux-gnu
    com/example/project/src/main/java /usr/local/lib/python3/site-packages application/x-www-form-urlencoded
    2024-01-15_backup_final_v2 Donaudampfschifffahrtsgesellschaft
""".split() + [symbol * 40 for symbol in "+/_-"]
WORDS = "get set user account request handler factory config manager service buffer index value reader session".split()


def find_pattern_matches(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def generate_labelled_samples(seed, samples_per_class):
    rng = random.Random(seed)
    for _ in range(samples_per_class):
        words = rng.choices(WORDS, k=6)
        yield rng.choice(
            ["_".join(words), "".join(map(str.title, words)), "_".join(words).upper()]
        ), False
        yield "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40))), True


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(
    spark, tmp_path
):
    rows = [
        (1, "😀 Password = 'abcdef' secret=abcde"),
        (2, f"token:{'0a' * 12}"),
        (3, None),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, jobs.secret_findings(spark, str(tmp_path)).collect())) == [
        (1, 1, 0, 0, sha256("assign:2:20"), "assign:2:20"),
        (2, 1, 0, 1, sha256("assign:0:30,hex:6:30"), "assign:0:30,hex:6:30"),
        (3, 0, 0, 0, sha256(""), ""),
    ]


def test_job_detects_sample_secrets_without_flagging_long_words(
    spark, large_sample_dir
):
    def build_expected_row(row):
        spans = find_pattern_matches(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            row["doc_id"],
            *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
            sha256(serialized_spans),
            serialized_spans,
        )

    actual = jobs.secret_findings(spark, large_sample_dir).collect()
    assert set(map(tuple, actual)) == set(
        map(build_expected_row, read_rows(large_sample_dir))
    )
