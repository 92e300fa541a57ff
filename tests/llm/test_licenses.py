"""Tests for license detection from file headers, falling back to the nearest license file. All files are synthetic."""

from __future__ import annotations

import math
import textwrap
from collections import Counter
from random import Random

import pytest

from alarmweave.llm.license_templates import TEMPLATES
from alarmweave.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import documents, generate_text

FILES_SCHEMA = "doc_id bigint, repo string, path string, text string"
COPYRIGHT = "Copyright (c) 2019 Example Widgets Ltd. All rights reserved.\n"


def make_source_file(license: str) -> str:
    paragraphs = (
        textwrap.fill(paragraph, 70)
        for paragraph in TEMPLATES[license][-1].split("\n\n")
    )
    return (
        textwrap.indent(COPYRIGHT + "\n\n".join(paragraphs), "# ", lambda _: True)
        + "\n\nimport os\n"
    )


def test_resolves_licenses_from_headers_license_files_and_inheritance(spark):
    long_text = generate_text(Random(14), 70_000)
    cases = [
        (
            "a",
            "LICENSE",
            f"MIT License\n\n{COPYRIGHT}{TEMPLATES['MIT'][-1]}",
            "MIT",
            "license_file",
            "LICENSE",
        ),
        ("a", "src/deep/er/main.py", "print()", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "src/license.py",
            "def check_license(): ...",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "a",
            "src/own.py",
            make_source_file("Apache-2.0"),
            "Apache-2.0",
            "header",
            "src/own.py",
        ),
        (
            "a",
            "two.c",
            make_source_file("BSD-2-Clause"),
            "BSD-2-Clause",
            "header",
            "two.c",
        ),
        (
            "a",
            "three.c",
            make_source_file("BSD-3-Clause"),
            "BSD-3-Clause",
            "header",
            "three.c",
        ),
        (
            "a",
            "lesser.c",
            make_source_file("LGPL-2.1"),
            "LGPL-2.1",
            "header",
            "lesser.c",
        ),
        (
            "a",
            "lib/COPYING.txt",
            TEMPLATES["GPL-3.0"][-1],
            "GPL-3.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("a", "./lib//x/y.c", None, "GPL-3.0", "inherited", "lib/COPYING.txt"),
        ("a", "library/y.c", "", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "lib/odd/Licence",
            "Ask us nicely.",
            "NOASSERTION",
            "license_file",
            "lib/odd/Licence",
        ),
        ("a", "lib/odd/z.c", "", "NOASSERTION", "inherited", "lib/odd/Licence"),
        ("a", None, None, "MIT", "inherited", "LICENSE"),
        ("b", "lib/y.c", "She lost her driving license on the way.", None, None, None),
        (
            "b",
            "unknown.c",
            "Released under the Frobnication License.",
            None,
            None,
            None,
        ),
        (
            "b",
            "end.txt",
            f"{long_text}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "end.txt",
        ),
        ("b", "closed.c", COPYRIGHT, "LicenseRef-Proprietary", "header", "closed.c"),
        (
            None,
            "LICENSE-A",
            "Released under the ISC License.",
            "ISC",
            "license_file",
            "LICENSE-A",
        ),
        (
            None,
            "LICENSE-B",
            "Released under the MIT License.",
            "MIT",
            "license_file",
            "LICENSE-B",
        ),
        (None, "tie.c", "", "MIT", "inherited", "LICENSE-B"),
    ]
    cases_with_ids = [*enumerate(cases), (3, cases[3]), (None, cases[1])]
    scanned = scan_licenses(
        documents(
            spark,
            [(doc_id, *case[:3]) for doc_id, case in cases_with_ids],
            FILES_SCHEMA,
        )
    )
    assert_rows_equal(
        scanned.drop("score"),
        [(doc_id, *case[:2], *case[3:]) for doc_id, case in cases_with_ids],
    )


def test_identifies_license_file_by_title_and_ignores_bundled_licenses(spark):
    terms = f"\n\n{COPYRIGHT}\n{generate_text(Random(15), 3000)}\n\n"
    bundled = f"\n\nThis product includes libwidget.\n\n{COPYRIGHT}{TEMPLATES['BSD-2-Clause'][-1]}"
    headers = {
        "GPL-2.0": "    GNU GENERAL PUBLIC LICENSE\n       Version 2, June 1991",
        "GPL-3.0": "    GNU GENERAL PUBLIC LICENSE\r\n       Version 3, 29 June 2007",
        "LGPL-3.0": "    GNU LESSER GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007",
        "Apache-2.0": "\n    Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/",
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal",
        "MIT": f"{COPYRIGHT}{COPYRIGHT}{TEMPLATES['MIT'][-1]}",
        "BSD-3-Clause": f"{COPYRIGHT}{TEMPLATES['BSD-3-Clause'][-1]}",
    }
    rows = [
        (0, license, "COPYING", header + terms + bundled)
        for license, header in headers.items()
    ]
    scanned = scan_licenses(documents(spark, rows, FILES_SCHEMA))
    assert_rows_equal(
        scanned.select("repo", "license"), [(license, license) for license in headers]
    )


def test_scores_match_tf_idf_cosine_similarity(spark):
    template = "free license for all all"
    texts = ["free license", "license for some", "license all all all"]
    term_freqs = [Counter(text.split()) for text in [template, *texts]]
    idf = {
        term: 1 + math.log(5 / (1 + sum(term in tf for tf in term_freqs)))
        for tf in term_freqs
        for term in tf
    }
    template_vector, *vectors = (
        {term: (1 + math.log(n)) * idf[term] for term, n in tf.items()}
        for tf in term_freqs
    )
    cosines = [
        sum(weight * template_vector.get(term, 0) for term, weight in vector.items())
        / (math.hypot(*vector.values()) * math.hypot(*template_vector.values()))
        for vector in vectors
    ]
    # Use enough duplicates of a passage to trigger salting. They must not affect its TF-IDF weights.
    rows = [(i, "a", "x", texts[min(i, 2)]) for i in range(1100)]
    scanned = scan_licenses(
        documents(spark, rows, FILES_SCHEMA), {"Free": [template]}, min_cosine=0
    )
    scores = [
        score for _, score in collect_sorted_rows(scanned.select("doc_id", "score"))
    ]
    assert scores == pytest.approx([cosines[min(i, 2)] for i in range(1100)])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [], FILES_SCHEMA)).isEmpty()
