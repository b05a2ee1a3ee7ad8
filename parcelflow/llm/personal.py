"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for the rest.

The patterns find well-formed e-mail and IP addresses, card and phone numbers.
The random field scores whole candidate segments (digit count, check digit,
shape, word before) and picks boundaries and kinds of a run of words together;
its segments are added where no pattern matched, and cover credentials and
other ways of writing the same data.
"""

import functools
import math
import random
import re
from array import array
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "key")
Span = tuple[int, int, str]

_EMAIL_LEFT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL_RIGHT = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number can only begin an address at its first digit, which keeps the search linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
# Nothing follows the digits, so giving none back finds the same and needs no memory for it.
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _EMAIL_LEFT:
            start -= 1
        if start < at and (tail := _EMAIL_RIGHT.match(text, at + 1)):
            done = tail.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that do not overlap within the kind, by start and then kind."""
    found: list[Span] = []
    if "@" in text:
        found += [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        # Leading zeros may be many; the rest has three digits at most.
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# --- the random field --------------------------------------------------------------

MAX_WORDS = 6
# No value of several words is longer; a single word may have any length.
MAX_CHARS = 60
_HINTS = {
    "key": {"token", "key", "apikey", "api_key", "api-key", "secret", "password", "passwd", "pwd", "auth", "bearer"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax"},
    "card": {"card", "visa", "mastercard", "amex"},
    "ip": {"ip", "host", "server", "address"},
    "email": {"email", "e-mail", "mail", "contact"},
}
_HINT_KINDS = {hint: kind for kind, hints in _HINTS.items() for hint in hints}
_WORD = re.compile(r"\S+")
_HOT = re.compile("[0-9@]")
_NOTE = re.compile("[0-9@=:]")
_NOTED = re.compile(r"(?<!\S)[^\s0-9@=:]*+[0-9@=:]\S*")
_LETTER = re.compile(r"[^\W\d_]")
_GROUPS = re.compile("[0-9]+")
_SEPARATORS = frozenset("-\u2013./")
# A hint with its sign inside a word, as in api_key=..., and the parts of such a word.
_ASSIGNED = re.compile(f"(?:{'|'.join(sorted(_HINT_KINDS))})[\"']?[=:]+[^=:]", re.I)
_PARTS = re.compile("[^=:&;]+[=:]*|[=:&;]+")
_LAST_NAME = re.compile("([a-z_-]+)[^a-z_-]*$")
_OPEN, _CLOSE = "\"'<[{=:#$&*|~`", "\"'>]},;:.!?#$&*|~`"


def _features(segment: str, words: int, before: tuple[str, ...]) -> tuple[str, ...]:
    """Names of what holds of a whole candidate segment and the word before it."""
    digits, letters = _digits(segment), bool(_LETTER.search(segment))
    count = len(digits)
    size = "none" if not count else next((n for n, most in (("few", 6), ("short", 9), ("phone", 13), ("card", 19)) if count <= most), "many")
    out = ["any", f"digits {size}", f"words {min(words, 4)}", "letters" if letters else "no letters"]
    if "@" in segment:
        out.append("at sign, dotted host" if re.search(r"[^@\s]@[^@\s]+\.[^@\s.]{2,}$", segment) and words == 1 else "at sign")
    if segment[0] == "+":
        out.append("plus")
    if "(" in segment:
        out.append("parenthesis")
    if 10 <= count <= 13 and not letters and [len(g) for g in _GROUPS.findall(segment)[-3:]] == [3, 3, 4]:
        out.append("phone groups")
    if 14 <= count <= 19 and not letters:
        out.append("check digit" if passes_luhn(digits) else "no check digit")
        if [len(g) for g in _GROUPS.findall(segment)] not in ([count], [4, 4, 4, count - 12], [4, 6, 5]):
            out.append("odd groups")
    if segment.count(".") == 3 and not letters and words == 1:
        out.append("four parts" if all(p.isdigit() and int(p[:4]) <= 255 for p in segment.split(".")) else "odd parts")
    if words == 1 and letters:
        if count and len(segment) >= 16 and segment.replace("_", "").replace("-", "").isalnum():
            out.append("long code")
        if "assigned key" in before:
            # A password may be a word like any other, but prose has few that are so long or change case inside.
            unlike_prose = count or len(segment) >= 12 or re.search("[a-z][A-Z]", segment)
            out.append("assigned code" if len(segment) >= 6 and unlike_prose else "assigned word")
    return (*out, *before)


class Run(NamedTuple):
    """Neighbouring words that may hold personal data: what the word before them hints at, and where they start and end."""

    before: tuple[str, ...]
    starts: array
    ends: array


class SpanField:
    """Weights of (feature, kind), and the dynamic programs over segments of at most ``MAX_WORDS`` words."""

    def __init__(self):
        self.weights: dict[str, list[float]] = {}

    def _candidate(self, run: Run, text: str, i: int, j: int) -> tuple[str, ...]:
        """Features of the words i to j (exclusive) of a run; none if they are no candidate segment."""
        start, end = run.starts[i], run.ends[j - 1]
        if j - i > 1 and end - start > MAX_CHARS or text[start : run.ends[i]] in _SEPARATORS or text[run.starts[j - 1] : end] in _SEPARATORS:
            return ()
        segment = text[start:end].lstrip(_OPEN).rstrip(_CLOSE)
        return _features(segment, j - i, run.before if i == 0 else ()) if segment else ()

    def _scores(self, names: tuple[str, ...]) -> list[float]:
        """Score by kind."""
        rows = [self.weights[n] for n in names if n in self.weights]
        return [sum(r[k] for r in rows) for k in range(len(KINDS))]

    def best(self, run: Run, text: str) -> list[tuple[int, int, int]]:
        """The likeliest segments (first word, end word, kind); words outside segments score 0.

        Only the scores of the last few words are kept, and two bytes a word to find the way back.
        """
        size = len(run.starts)
        reach = deque([0.0], MAX_WORDS)
        words, kinds = bytearray(size + 1), bytearray(size + 1)
        known: dict[tuple[str, ...], tuple[float, int]] = {}
        for j in range(1, size + 1):
            top = reach[-1]
            for back in range(min(MAX_WORDS, j), 0, -1):
                if names := self._candidate(run, text, j - back, j):
                    if names not in known:
                        known[names] = max((s, k) for k, s in enumerate(self._scores(names)))
                    score, kind = known[names]
                    if reach[-back] + score > top:
                        top, words[j], kinds[j] = reach[-back] + score, back, kind
            reach.append(top)
        out, j = [], size
        while j:
            if words[j]:
                out.append((j - words[j], j, kinds[j]))
            j -= words[j] or 1
        return out[::-1]

    def learn(self, run: Run, text: str, truth: list[tuple[int, int, int]], rate: float) -> None:
        """One gradient step on the log-likelihood of the true segments."""
        n = len(run.starts)
        spans = [(i, j) for i in range(n) for j in range(i + 1, min(i + MAX_WORDS, n) + 1)]
        features = {span: names for span in spans if (names := self._candidate(run, text, *span))}
        scores = {span: self._scores(names) for span, names in features.items()}
        ahead, behind = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        for j in range(1, n + 1):
            ways = [ahead[j - 1]] + [ahead[i] + s for i in range(max(0, j - MAX_WORDS), j) for s in scores.get((i, j), [])]
            ahead[j] = _log_sum(ways)
        for i in range(n - 1, -1, -1):
            ways = [behind[i + 1]] + [behind[j] + s for j in range(i + 1, min(i + MAX_WORDS, n) + 1) for s in scores.get((i, j), [])]
            behind[i] = _log_sum(ways)
        for (i, j), by_kind in scores.items():
            for kind, score in enumerate(by_kind):
                step = rate * (((i, j, kind) in truth) - math.exp(ahead[i] + score + behind[j] - ahead[n]))
                for name in features[i, j] if abs(step) > 1e-6 else ():
                    self.weights.setdefault(name, [0.0] * len(KINDS))[kind] += step


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _words(text: str) -> Iterator[tuple[int, int]]:
    """Where words start and end, without those that no run needs.

    A run needs words with a digit, @ or sign, the one after them, and the two
    before them for a hint. A hint with its sign, as in ``api_key=...``, is a word of its own.
    """
    at = 0
    while m := _NOTED.search(text, at):
        before = [w.span() for w in _WORD.finditer(text, max(at, m.start() - MAX_CHARS), m.start())]
        yield from before[-2:]
        if _ASSIGNED.search(m[0]):
            for part in _PARTS.finditer(m[0]):
                yield m.start() + part.start(), m.start() + part.end()
        else:
            yield m.span()
        at = m.end()
        if (after := _WORD.search(text, at)) and not _NOTE.search(after[0]):
            yield after.span()
            at = after.end()


def candidate_runs(text: str) -> Iterator[Run]:
    """Runs of neighbouring words that can be part of personal data.

    These are words with a digit or @, lone separators between them, and
    whatever a text assigns to a password, key or the like. Any other word is
    in no candidate segment, so the best segments of a text are those of its runs.
    """
    hint, assigned = "", False
    run = Run((), array("q"), array("q"))
    for start, end in _words(text):
        word = text[start:end]
        value = assigned and _HINT_KINDS.get(hint) == "key" and _LETTER.search(word) and word[-1] not in "=:"
        if value or _HOT.search(word) or run.starts and word in _SEPARATORS:
            if not run.starts and hint in _HINT_KINDS:
                kind = _HINT_KINDS[hint]
                run = Run((f"before {kind}", *([f"assigned {kind}"] if assigned else [])), run.starts, run.ends)
            run.starts.append(start)
            run.ends.append(end)
            assigned = False
            continue
        if run.starts:
            yield run
            hint, assigned, run = "", False, Run((), array("q"), array("q"))
        signed = word.rstrip("\"'")[-1:] in ("=", ":")
        if name := _LAST_NAME.search(word[-MAX_CHARS:].lower()):
            hint, assigned = name[1], signed
        else:
            assigned = assigned or signed
    if run.starts:
        yield run


def made_up_example(rng: random.Random) -> tuple[str, list[tuple[int, int, int]]]:
    """A run of words for training, with its true segments; all values are random."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    letters = lambda n, of="abcdefghijklmnopqrstuvwxyz": "".join(rng.choice(of) for _ in range(n))
    code = lambda n, of: letters(n - 2, of + "0123456789") + rng.choice(of) + number(1)

    def card() -> str:
        head = number(15)
        last = next(d for d in "0123456789" if passes_luhn(head + d))
        sep = rng.choice(["", "", " ", "-"])
        return sep.join(re.findall("....", head + last))

    plain = [
        lambda: number(rng.randint(1, 8)), lambda: f"{number(2)}.{number(2)}", lambda: f"20{number(2)}-{number(2)}-{number(2)}",
        lambda: f"v{number(1)}.{number(1)}.{number(2)}", lambda: f"{number(2)}%", lambda: f"{number(3)},{number(3)}", lambda: f"{number(2)}:{number(2)}",
        lambda: number(rng.randint(9, 16)) + "1", lambda: "@" + code(5, "abcdef"), lambda: f"{code(3, 'abc')}-{number(2)}",
        lambda: f"{number(2)} - {number(rng.randint(1, 4))}",
    ]
    phones = ["+1 ({}) {}-{}", "+1-{}-{}-{}", "({}) {}-{}", "+44 {} {} {}", "{}-{}-{}", "{} - {} - {}", "{}.{}.{}"]
    kinds = [
        lambda: f"{code(6, 'abcdefgh')}@{code(5, 'mnopq')}.{rng.choice(['com', 'org', 'net'])}",
        lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        card,
        lambda: rng.choice(phones).format(number(3), number(3), number(4)),
        lambda: code(rng.choice([20, 32, 40]), rng.choice(["abcdef", "ABCDEFGHIJKLMNOP", "abcxyzABCXYZ"])),
    ]
    words, truth, before = [], [], ""
    if rng.random() < 0.25:
        # What is assigned to a password is a code, or a word that only speaks of it.
        before = rng.choice(sorted(_HINTS["key"])) + rng.choice([": ", " = ", "="])
        if rng.random() < 0.6:
            truth.append((0, 1, KINDS.index("key")))
            words.append(rng.choice([lambda: letters(rng.randint(12, 30)), lambda: letters(6) + letters(5).title(), lambda: code(9, "abcdefg")])())
        else:
            words.append(letters(rng.randint(2, 10)))
    for _ in range(rng.randint(not words, 3)):
        if rng.random() < 0.5:
            words += rng.choice(plain)().split()
        else:
            kind = rng.randrange(len(kinds))
            parts = kinds[kind]().split()
            truth.append((len(words), len(words) + len(parts), kind))
            words += parts
    if not before and truth and truth[0][0] == 0 and rng.random() < 0.4:
        before = rng.choice(sorted(_HINTS[KINDS[truth[0][2]]])) + " "
    return before + " ".join(words), truth


@functools.lru_cache(maxsize=1)
def trained_field(examples: int = 4000, seed: int = 5) -> SpanField:
    """The random field, fitted to made-up runs by stochastic gradient ascent."""
    field, rng = SpanField(), random.Random(seed)
    for step in range(examples):
        text, truth = made_up_example(rng)
        for run in candidate_runs(text):
            field.learn(run, text, truth, 0.5 * (1 - step / examples) + 0.02)
    return field


def personal_spans(text: str | None, field: SpanField) -> tuple[list[Span], list[Span]]:
    """(pattern spans, all spans): the field's segments join where they overlap no pattern span.

    A NULL or empty text has none.
    """
    if not text:
        return [], []
    fixed = pattern_spans(text)
    added: list[Span] = []
    taken = sorted((a, b) for a, b, _ in fixed)
    at = 0
    for run in candidate_runs(text):
        for i, j, kind in field.best(run, text):
            start, end = run.starts[i], run.ends[j - 1]
            inner = text[start:end].lstrip(_OPEN)
            start, end = end - len(inner), end - len(inner) + len(inner.rstrip(_CLOSE))
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if start < end and not any(a < end and b > start for a, b in taken[at : at + 2 * MAX_WORDS]):
                added.append((start, end, KINDS[kind]))
    return fixed, sorted(fixed + added, key=lambda s: (s[0], KINDS.index(s[2])))
