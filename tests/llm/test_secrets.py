import random
import re

from tablecheck.llm.secrets import find_secrets, fit_tagger

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_matches(text):
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


def test_patterns_and_tagged_secrets(documents):
    # All credentials here are made up for the test.
    random.seed(4)
    code = lambda k, letters="0123456789abcdef": "".join(random.choices(letters, k=k))
    prose = lambda k: " ".join(random.choices(["the", "tokens", "été", "of", "secret", "a", "12", "x-ray", "Password"], k=k))
    texts = [None, "", "token=token:abcdefghij", "Token : 'short'", f"API_KEY='{code(20)}' ſecret=abcdefghi", "AKIA" + "A" * 11, f"é AKIAAKIA{code(20, 'AZ09')}"]
    texts += [f'{prose(30)} token = "{code(40)}" {prose(20)}' for _ in range(150)] + [prose(60) for _ in range(150)]
    texts += [f"{prose(20)} key = \"{code(31)}\" {prose(10)}" for _ in range(10)]
    docs = documents(enumerate(texts))
    found = {r.row.doc_id: [tuple(s) for s in r.found] for r in find_secrets(docs, fit_tagger(docs.where(f"doc_id < {len(texts) - 10}"))).collect()}
    for i, text in enumerate(texts):
        assert sorted(s for s in found[i] if s[0] != "tagged") == sorted(plain_matches(text or ""))
        assert found[i] == sorted(found[i], key=lambda s: (s[1], ["assign", "access", "hex", "tagged"].index(s[0])))
    tagged = [any(s[0] == "tagged" for s in found[i]) for i in range(len(texts))]
    assert sum(tagged[-10:]) >= 8 and sum(tagged[157:307]) == 0


def test_empty_table(documents):
    assert find_secrets(documents([]), fit_tagger(documents([]))).collect() == []
