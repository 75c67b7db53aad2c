"""Inputs that real corpora hold now and then: odd links, repeated ids, long runs of blanks. All rows are made up."""

import random
import re
import time

from pyspark.sql import functions as F

from accesslens.llm import passages, personal, urls


def test_links_in_all_their_spellings(spark):
    bad = "http://bad.example/p/x?a=1&b=2"
    spellings = {
        f"<link rel=canonical href={bad}>": "block",
        f'<link data-href="http://ok.example/" rel=canonical href="{bad}">': "block",
        f'<link rel=canonical href="{bad}" title=x>': "block",
        f"<link href='{bad}' rel='canonical'/>": "block",
        f'<meta http-equiv=refresh content="0;url={bad}">': "block",
        f"""<meta http-equiv="Refresh" content="3; URL='{bad}'">""": "block",
        f"<meta content=0;url={bad} http-equiv=refresh>": "block",
        '<link rel=canonical href="http://bad.example/p/x?a=1&amp;b=2">': "block",
        '<link rel=canonical href="http&#58;//bad.example/q/../p/./x?a=1&#x26;b=2">': "block",
        f'<link rel=stylesheet href="{bad}">': "allow",
        f'<link rel=canonical title="{bad}">': "allow",
    }
    rows = [(i, f"http://h{i}.example/a", html) for i, html in enumerate(spellings)]
    rows += [(100, "http://bad.example/n/deep/er/page", '<link rel=canonical href="../../../p/x?a=1&b=2">'),
             (101, "http://bad.example/n/", '<link rel=canonical href="../../../p/x?a=1&amp;b=2">'),
             (102, "http://bad.example/n/..", None), (103, bad, None)]
    got = {r["page_id"]: r["verdict"] for r in urls.judge_urls(
        spark.createDataFrame(rows, "page_id int, url string, html string"), [], ["bad.example/p/"]).collect()}
    assert [got[i] for i in range(len(spellings))] == list(spellings.values())
    assert (got[100], got[101], got[102], got[103]) == ("block", "block", "allow", "block")


def test_repeated_rows_keep_their_text_once(spark):
    r = random.Random(8)

    def prose(n):
        return "".join(r.choices("abcdefgh ", k=n))

    one, shared, own = prose(464), prose(200), prose(300)
    rows = [(1, one), (1, one), (2, shared), (2, shared + own), (3, prose(150)), (4, one + "!"), (None, one)]
    found = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((x["doc_id"], bytes(x["kept"]).decode()) for x in found)
    assert kept == sorted([(1, one), (1, ""), (2, shared), (2, own), (3, rows[4][1]), (4, "!")])


def test_long_runs_of_blanks_take_linear_time():
    text = "a“" + " " * 1_000_000 + "(at)" + "\t" * 1_000_000 + "jo.doe (at) mail" + " " * 500_000 + "(dot) example.com"
    began = time.process_time()
    found = personal.find_spans(text)
    assert time.process_time() - began < 5
    assert [(k, d) for _, _, k, d in found] == [(0, True)]


def test_plain_identifiers_equal_their_patterns():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")

    def luhn(s):
        digits = [int(c) for c in re.sub("[^0-9]", "", s)][::-1]
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    valid = (lambda s: True, lambda s: all(int(p) <= 255 for p in s.split(".")), luhn, lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15)
    r = random.Random(9)
    pieces = ["@", ".", "+", "-", " ", "(", ")", "a", "é", "_", "0", "1", "25", "255", "4111 1111 1111 1111", "10.0.0.1", "+49 30 12345", "x@y.de"]
    for _ in range(4000):
        text = "".join(r.choices(pieces, k=r.randint(1, 25)))
        want = [(m.start(), m.end(), k) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid[k](m[0])]
        assert personal.plain_spans(text) == sorted(want, key=lambda s: (s[0], s[2])), text
