"""The cheapest repair of a conversation by plain search, turn by turn over all edits."""

import hashlib
import re
from itertools import pairwise

FULL = {"u": "user", "a": "assistant"}


def _follows(last):
    return "a" if last == "u" else "u"


def _keep_best(found, last, entry):
    found[last] = min(found.get(last, entry), entry)


def _with_inserts(found):
    out = dict(found)
    for _ in range(3):
        for last, (cost, edits, result) in list(out.items()):
            new = _follows(last)
            _keep_best(out, new, (cost + 3, edits + "I", (*result, (FULL[new], ""))))
    return out


def cheapest_repair(turns):
    """``gaps, blank, duplicate, truncated, illegal, cost, audit, sha256`` of ``turn, role, text`` rows; null text is a space."""
    turns = [(t, " " if role is None else role, " " if text is None else text) for t, role, text in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    faults, seen = [], set()
    found = {"": (0, "", ())}  # the best way to each last initial
    for _, role, text in turns:
        core = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        before, found = _with_inserts(found), {}
        for last, (cost, edits, result) in before.items():
            _keep_best(found, last, (cost + 4, edits + "D", result))
            for name, price, edit in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                fits = name[:1] == _follows(last) or (name[:1] == "s" and last == "")
                if fits and fault not in ("blank", "duplicate"):
                    _keep_best(found, name[:1], (cost + price + 3 * (fault == "truncated"), edits + edit, (*result, (name, text))))
    cost, audit, result = min(entry for last, entry in _with_inserts(found).items() if last in ("", "a"))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
    return gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest
