"""Secret scans: a wide search for key-like strings, and a random forest that
removes the false positives.

The search takes every long run of key characters that mixes in digits, short
ones near a credential's name, every value that is assigned to such a name,
whatever it looks like, and passwords inside addresses.
The forest judges each by its length, its character transitions, how much of it
consists of dictionary words, whether it is part of a path, and the words
around it. It learns from labelled findings; ``example_findings`` makes a
starter set, and findings that a team has reviewed can take its place.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.forest import Forest
from ludex.llm.text import text_function

_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_\-]{16,}(?:={1,2}(?![\w+/=]))?")
_SHORT = re.compile(rb"(?<![\w+/\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{8,15}(?![\w+/\-=])")
#: A password between the user's name and the host of an address.
_ADDRESS = re.compile(rb"""://[^\s/:@"'<>]*:([^\s/@"'<>]+)@""")
_ASSIGNS = re.compile(rb"[:=]+>?[ \t]*")
#: What stands before an assigned value: its name, and the sign between them.
_NAME = re.compile(rb"([A-Za-z][\w.\-]*)[\"'`\])]{0,2}[ \t]*[:=]+>?[ \t]*[\"'`]?$")
_NAME_PARTS = re.compile(rb"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: A value in quotes, and where one without them ends, not counting closing punctuation.
_QUOTED = re.compile(rb"""(["'`])((?:\\.|(?!\1)[^\\\n])+)\1""")
_BARE_END, _CLOSING = re.compile(rb"""\s|["'`<](?:[\s,;)\]}>/]|$)|$"""), b",;)]}."
#: Code and placeholders that stand where a credential could.
_STAND_IN = re.compile(rb"[$%<{(\[].*|[*.xX_\-]+|[A-Za-z_]\w*(?:(?:\.|->|::)[A-Za-z_]+)*[(\[].*|"
                       rb"[A-Za-z_]+(?:(?:\.|->|::)[A-Za-z_]+)+", re.DOTALL)
_DIGIT, _LETTER = re.compile(rb"[0-9]"), re.compile(rb"[A-Za-z]")
_WORD = re.compile(rb"[a-z]+")
#: Bytes of text looked at before and after a candidate, and of a long candidate
#: to see what it consists of.
_CONTEXT, _SEEN = 48, 512
#: Words near credentials, and words near values that only look like them.
SECRET_WORDS = frozenset(b"access api apikey auth bearer credential credentials key passwd password private pwd "
                         b"secret token".split())
PUBLIC_WORDS = frozenset(b"build checksum commit digest etag file hash id image integrity md5 revision sha sha1 "
                         b"sha256 uuid version".split())
#: Ends of names whose values are secret by themselves.
CREDENTIALS = (b"password", b"passwd", b"passphrase", b"pwd", b"secret", b"token", b"apikey", b"credential", b"credentials")
#: Words that describe a credential or keep its place.
STAND_INS = frozenset(b"any bearer bool boolean bytes changeme char empty example expired false hidden incorrect int "
                      b"invalid missing nil none null number optional password redacted required secret str string "
                      b"text token true undefined unknown varchar void wrong".split())
#: Words that identifiers and paths are made of.
DICTIONARY = frozenset(b"access account action application archive article backup branch build cache center client "
                       b"common config content control data default description design detail development document "
                       b"download error event example feature file form frame global group handler header history home "
                       b"image index info input item library line link list local login main manager media message "
                       b"model module name network object option order page parser password path photo picture plugin "
                       b"post process product profile project public query release report request resource response "
                       b"result review sample script search section server service session setting source status "
                       b"storage store string style summary support system table template test text theme title "
                       b"update upload user value version video view web widget window".split())
MASK = b"[SECRET]"


def credential_name(before: bytes) -> int:
    """Whether the text before a value assigns it to a credential: 2 for a
    name such as password or api_key, 1 for one with a related word, else 0."""
    match = _NAME.search(before)
    if not match:
        return 0
    parts = [part.lower() for part in _NAME_PARTS.findall(match[1])]
    if parts and (parts[-1].endswith(CREDENTIALS) or parts[-1] == b"key" and not SECRET_WORDS.isdisjoint(parts[:-1])):
        return 2
    return int(not SECRET_WORDS.isdisjoint(parts))


def features(before: bytes, value: bytes, after: bytes, length: int | None = None) -> list[float]:
    """What the forest knows of a candidate and the text around it. Of a long
    one ``value`` may be the start only, if its ``length`` is given."""
    length = length or len(value)
    kinds = [0 if 48 <= c <= 57 else 1 if 97 <= c <= 122 else 2 if 65 <= c <= 90 else 3 for c in value]
    parts = _WORD.findall(re.sub(rb"([A-Z])", rb" \1", value).lower()) + _WORD.findall(value.lower())
    near = before.lower().split(b"\n")[-1].split()[-4:]
    near = {w for part in near for w in re.split(rb"[^a-z0-9]+", part)}
    line, rest = before.split(b"\n")[-1], after.split(b"\n")[0]
    return [
        credential_name(before),
        float(value.lower() in STAND_INS or bool(_STAND_IN.fullmatch(value))),
        float(value.isalpha() and line.endswith(b" ") and (len(line.split()) > 2 or bool(_LETTER.search(rest)))),
        length,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value),
        -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()),
        kinds.count(0) / len(value),
        kinds.count(3) / len(value),
        sum(len(w) for w in set(parts) if w in DICTIONARY) / len(value),
        float(value.count(b"/") + before.endswith((b"/", b".", b"@", b"#")) + after.startswith((b"/", b".", b"@"))),
        float(bool(near & SECRET_WORDS)),
        float(bool(near & PUBLIC_WORDS)),
        float(before.rstrip(b"\"' ").endswith((b"=", b":"))),
        float(before.endswith((b'"', b"'")) and after.startswith((b'"', b"'"))),
        float(after.startswith(b"@") and before.endswith(b":") and b"://" in before),
    ]


def example_findings(n: int = 3000, seed: int = 42) -> list[tuple[bytes, bytes, bytes, int]]:
    """Made-up labelled findings: (text before, candidate, text after, label).

    Half are random keys where credentials stand; the others are checksums,
    commit ids, identifiers, paths, numbered names and rulers. As many again
    are values assigned to credentials: passwords that people choose, and
    code, placeholders and prose in their place. A third part stands in
    addresses or follows a credential's name in a sentence.
    """
    random = np.random.default_rng(seed)
    pick = lambda choices: choices[random.integers(len(choices))]
    draw = lambda alphabet, size: bytes(alphabet[i] for i in random.integers(0, len(alphabet), size))
    hexa, mixed = b"0123456789abcdef", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    secret, public, words = sorted(SECRET_WORDS), sorted(PUBLIC_WORDS), sorted(DICTIONARY)
    found = []
    for i in range(n):
        quote = pick([b'"', b"'", b""])
        key = draw(pick([hexa, mixed, mixed + b"+/", mixed + b"_-"]), int(pick([20, 24, 32, 40, 40, 48, 64])))
        lead = b" ".join(pick(words) for _ in range(3)) + b" "
        if i % 2 == 0:
            found.append((lead + pick(secret) + pick([b" = ", b"=", b": ", b" "]) + quote, key, quote + b" ", 1))
        else:
            name = pick([b"-", b"_", b"/"]).join(pick(words) for _ in range(4)) + b"%d" % random.integers(10000)
            before, value = pick([
                (pick(public) + pick([b" = ", b": ", b" "]) + quote, draw(hexa, int(pick([32, 40, 64])))),
                (pick(secret + public) + pick([b" = ", b": ", b" "]) + quote, name),
                (lead + pick([b"/", b"see ", b"https://example.com/"]), name),
                (lead, b"-".join(draw(hexa, size) for size in (8, 4, 4, 4, 12))),
                (lead, pick([b"-", b"=", b"_"]) * 20 + b"%d" % random.integers(100))])
            found.append((before, value, quote + pick([b" ", b".html", b"/"]), 0))
    found += [assigned_example(pick, draw, i % 2) for i in range(n)]
    return found + [mentioned_example(pick, draw, i % 2) for i in range(n // 3)]


def mentioned_example(pick: Callable, draw: Callable, label: int) -> tuple[bytes, bytes, bytes, int]:
    """One made-up value in an address or in a sentence about credentials."""
    words, lower, digits = sorted(DICTIONARY), b"abcdefghijklmnopqrstuvwxyz", b"0123456789"
    chosen = pick([pick(words) + draw(digits, int(pick([2, 3, 4]))), draw(lower + lower.upper() + digits, int(pick([8, 10, 12, 15])))])
    if pick([True, False]):
        before = pick([b"postgres", b"mysql", b"amqp", b"https", b"redis"]) + b"://" + pick([b"", b"admin", b"root", pick(words)]) + b":"
        value = chosen if label else pick([*sorted(STAND_INS), b"${PASSWORD}", b"$PASS", b"********", b"xxxx"])
        return before, value, b"@" + pick([b"localhost", b"db.example.com", b"10.0.0.5"]) + pick([b"/", b":5432/"]) + pick(words), label
    if label:
        return b"the " + pick([b"password", b"token", b"secret", b"passwd"]) + pick([b" is ", b" was ", b" "]), chosen + b"x7", pick([b" ", b"\n", b". "]), 1
    name = pick(words) + pick([b"-", b"_", b"/"]) + pick(words)[:5] + draw(digits, 1)
    return b"the " + pick(sorted(SECRET_WORDS)) + pick([b" of ", b" in ", b" see "]), name[:15], pick([b" ", b"\n", b".py "]), 0


def assigned_example(pick: Callable, draw: Callable, label: int) -> tuple[bytes, bytes, bytes, int]:
    """One made-up value assigned to a credential's name, in code, settings or an address."""
    words, lower = sorted(DICTIONARY), b"abcdefghijklmnopqrstuvwxyz"
    name = pick([b"", b"DB_", b"my_", b"user."]) + pick([*CREDENTIALS, b"api_key", b"SECRET_KEY", b"PASSWORD", b"authToken"])
    quote = pick([b'"', b"'", b""])
    sign = pick([b" = ", b"=", b": ", quote + b": "])
    if label:
        word = pick([pick(words), draw(lower, int(pick([4, 6, 8, 11])))])
        value = pick([word, word + draw(b"0123456789", int(pick([1, 2, 4]))), b"-".join(draw(lower, 6) for _ in range(4)),
                      draw(lower + lower.upper() + b"0123456789!#%&*+-?@^_", int(pick([6, 8, 10, 12, 16, 24]))),
                      draw(lower + lower.upper(), int(pick([12, 20, 32])))])
        if quote and pick([True, False, False]):
            value = b" ".join(pick(words) for _ in range(4))
        if pick([True, False, False, False]):
            return pick([b"export ", b"see https://example.com/?"]) + name + b"=", value.replace(b" ", b""), pick([b"\n", b"&page=1"]), 1
        return pick([b"\n", b"\n  "]) + name + sign + quote, value, quote + pick([b"\n", b"", b",\n"]), 1
    stand_in = pick([*sorted(STAND_INS), b"${" + name + b"}", b"<" + name + b">", b"********", b"xxxx"])
    code = pick([b"get_" + pick(words) + b"()", pick(words) + b"." + pick(words), b'os.environ["' + name + b'"]'])
    if pick([True, False, False]):
        word = pick([pick(words), draw(lower, int(pick([2, 4, 6, 8])))])
        return pick([b"the ", b"\n", b"see the " + pick(words) + b" "]) + name + b": ", word, b" " + pick(words) + b" " + pick(words), 0
    return pick([
        (b"\n" + name + sign + quote, stand_in, quote + b"\n", 0),
        (b"\n" + name + pick([b" = ", b"="]), code, b"\n", 0),
        (b"\n" + pick([b"key", b"access", b"api", b"auth"]) + sign + quote, pick(words), quote + b"\n", 0)])


def assigned_value(text: bytes, sign: int, start: int, end: int) -> tuple[int, int] | None:
    """Start and end of the value after an assignment sign at ``sign``; without
    quotes it goes up to ``end``. In addresses and connection strings it ends
    where the next setting begins."""
    if match := _QUOTED.match(text, start):
        return match.span(2)
    if not text[start:start + 1].strip(b" \t\n\r\v\f\"'`"):
        return None
    last = max(start + 1, end)
    name = re.search(rb"([?&;])[ \t]*[\w.\- ]+$", text[max(0, sign - _CONTEXT):sign])
    if name:
        last = min([last, *(at for stop in (b"&#" if name[1] != b";" else b";") if (at := text.find(stop, start, last)) >= 0)])
    return (start, last) if start < last else None


class SecretScanner:
    """Finds candidates in a text and scores them with a trained forest."""

    def __init__(self, findings: Iterable[tuple[bytes, bytes, bytes, int]] | None = None, threshold: float = 0.5):
        findings = example_findings() if findings is None else list(findings)
        rows = np.array([features(*finding[:3]) for finding in findings])
        self.forest = Forest().fit(rows, np.array([finding[3] for finding in findings]))
        self.threshold = threshold

    def search(self, text: bytes) -> list[tuple[int, int, float, bool]]:
        """(start, length, score, is_secret) of each candidate, in bytes."""
        found, done, stop, end = {}, 0, 0, 0
        for sign in _ASSIGNS.finditer(text):
            if sign.start() < done or not credential_name(text[max(0, sign.start() - _CONTEXT):sign.end()]):
                continue
            if stop <= sign.end():  # values on one unbroken line share its end
                stop = _BARE_END.search(text, min(sign.end() + 1, len(text))).start()
                end = sign.end() + len(text[sign.end():stop].rstrip(_CLOSING))
            if span := assigned_value(text, sign.start(), sign.end(), end):
                found[span] = self._score(text, *span)
                if found[span] >= self.threshold:
                    done = span[1]
        self._add(text, found, (match.span(1) for match in _ADDRESS.finditer(text)))
        self._add(text, found, (match.span() for match in _CANDIDATE.finditer(text)
                                if _DIGIT.search(match.group()) and _LETTER.search(match.group())))
        self._add(text, found, (match.span() for match in _SHORT.finditer(text) if _LETTER.search(match.group()) and not
                                SECRET_WORDS.isdisjoint(_WORD.findall(text[max(0, match.start() - _CONTEXT):match.start()].lower()))))
        return [(start, end - start, score, score >= self.threshold) for (start, end), score in sorted(found.items())]

    def _add(self, text: bytes, found: dict, spans: Iterable[tuple[int, int]]) -> None:
        """Score further spans, but for those within a secret found before."""
        secret = sorted(span for span, score in found.items() if score >= self.threshold)
        for start, end in spans:
            before = bisect_left(secret, (end, 0)) - 1
            if (start, end) not in found and (before < 0 or secret[before][1] <= start):
                found[start, end] = self._score(text, start, end)

    def _score(self, text: bytes, start: int, end: int) -> float:
        return self.forest.score(features(
            text[max(0, start - _CONTEXT):start], text[start:min(end, start + _SEEN)], text[end:end + _CONTEXT], end - start))

    def mask(self, text: bytes) -> bytes:
        """The text with every secret replaced by ``MASK``."""
        parts, done = [], 0
        for start, length, _, secret in self.search(text):
            if secret:
                parts += [text[done:start], MASK]
                done = start + length
        return b"".join([*parts, text[done:]])


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Every candidate in the documents (doc_id, text), with its verdict.

    Returns doc_id, start and length (bytes of the UTF-8 text), score (0 to 1)
    and is_secret. Null and empty texts hold none; repeated documents are
    reported each time.
    """
    search = text_function((scanner or SecretScanner()).search,
                           "array<struct<start: bigint, length: bigint, score: double, is_secret: boolean>>")
    return (docs.select("doc_id", search("text").alias("found"))
            .select("doc_id", F.explode("found").alias("finding")).select("doc_id", "finding.*"))


def mask_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """All documents with their columns, secrets in ``text`` masked; a null
    text stays null."""
    masked = text_function((scanner or SecretScanner()).mask, "binary")("text").cast("string")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))
