"""Personal data in texts: where it stands and of what kind.

An Aho-Corasick automaton runs over each text once and stops at anchors: at
signs, plus signs, digits, scheme marks and words that announce an identifier.
At each anchor a small parser for that kind finds the boundaries and checks the
value.  Nothing is searched away from an anchor.

Kinds, in this order:

- ``email``, ``ip``, ``card`` (passes the Luhn check), ``phone`` (international)
- ``account``: an identifier after a word such as "IBAN" or "passport"
- ``login``: user name and password inside a URL
- ``secret``: a password, token or key given after its name, or an access key with a known beginning
"""

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "account", "login", "secret")
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Words that announce an identifier.
CUES = ("iban", "passport", "social security", "ssn", "account number", "account no", "customer id", "tax id",
        "kontonummer", "steuernummer", "cuenta")
#: Names of secrets, and how access keys begin.
SECRETS = ("password", "passwd", "token", "secret", "api_key", "apikey", "access_key")
KEY_STARTS = ("AKIA", "ASIA")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"[ \t]*+(?:(?:number|no|nr|is|code)\b\.?[ \t]*+)?[:=#]?[ \t]*+((?:[A-Za-z0-9]+[ -]?){0,33}[A-Za-z0-9]+)")
_LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")
_SECRET = re.compile(r"""["']?[ \t]*+[:=][ \t]*+["']?([A-Za-z0-9+/_.~-]{8,}+)""")
_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")
_DIGITS = frozenset("0123456789")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def at_most_255(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 3 or len(number) == 3 and number <= "255"


def account_length(value: str) -> int:
    """How many characters of ``value`` are an identifier: leading parts of upper-case letters and digits, 6 to 34
    in all, at least 5 of them digits.  0 if there is none."""
    end = size = digits = 0
    for part in re.finditer(r"[A-Za-z0-9]+", value):
        if not re.fullmatch(r"[A-Z]*[0-9][A-Z0-9]*", part[0]) or size + len(part[0]) > 34:
            break
        end, size, digits = part.end(), size + len(part[0]), digits + sum(c in _DIGITS for c in part[0])
    return end if size >= 6 and digits >= 5 else 0


def anchors() -> ahocorasick.Automaton:
    """The automaton over all anchors; each carries what kind of parser it starts."""
    found = ahocorasick.Automaton()
    for d in _DIGITS:
        found.add_word(d, "digit")
    found.add_word("@", "at")
    found.add_word("+", "plus")
    found.add_word("://", "scheme")
    for cue in CUES:
        for written in {cue, cue.upper(), cue.capitalize(), cue.title()}:
            found.add_word(written, "cue")
    for name in SECRETS:
        for written in {name, name.upper(), name.capitalize()}:
            found.add_word(written, "secret")
    for start in KEY_STARTS:
        found.add_word(start, "key")
    found.make_automaton()
    return found


def personal_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` in code points, by kind and then start; those of a kind never overlap.

    A value that fails its check is passed over as a whole.
    """
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    past = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on
    last_digit = -2

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        past[kind] = end
        if valid:
            spans[kind].append((start, end))

    for at, anchor in automaton.iter(text):
        if anchor == "digit":
            starts_run, last_digit = at != last_digit + 1, at
            if (starts_run or at == past["ip"]) and at >= past["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(at_most_255(p) for p in m.groups()))
            if at >= past["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 13 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "plus":
            if at >= past["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= sum(c in _DIGITS for c in m[0]) <= 15)
        elif anchor == "at":
            start = at
            while start > past["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                take("email", start, m.end())
        elif anchor == "scheme":
            if m := _LOGIN.match(text, at - 2):
                take("login", *m.span(1))
        elif anchor == "secret":
            if at >= past["secret"] and (m := _SECRET.match(text, at + 1)) and not _DIGITS.isdisjoint(m[1]):
                take("secret", *m.span(1))
        elif anchor == "key":
            if at - 3 >= past["secret"] and (m := _KEY.match(text, at + 1)):
                take("secret", at - 3, m.end())
        elif at >= past["account"] and (m := _ACCOUNT.match(text, at + 1)) and (n := account_length(m[1])):
            take("account", m.start(1), m.start(1) + n)
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def find_personal_data(text: Column) -> Column:
    """An array of ``(kind, start, end)`` per text; empty for a null or empty text."""

    @F.arrow_udf(SPANS)
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = anchors()
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for column in columns:
            yield pa.array(
                [[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t.as_py(), automaton)]
                 for t in column], pa.list_(kind))

    return find(F.coalesce(text, F.lit("")))


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
