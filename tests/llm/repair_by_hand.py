"""Reference implementations of conversation repair, using exhaustive enumeration or dynamic programming."""

import hashlib
import re
from itertools import pairwise, product

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
ROLES = ("user", "assistant")


def find_faults(rows) -> list:
    seen, faults = set(), []
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_truncated = non_whitespace and non_whitespace[-1] not in ".!?"
        faults.append(
            "blank"
            if not non_whitespace
            else (
                "duplicate"
                if (role, text) in seen
                else "truncated" if is_truncated else None
            )
        )
        seen.add((role, text))
    return faults


def _candidate_edits(rows):
    """Yield (cost, audit, lines) options: insertions before each row, edits to that row, then trailing insertions."""
    insertions = [(0, "", []), *((5, "I", [(role, "")]) for role in ROLES)]
    for (_, role, text), fault in zip(rows, find_faults(rows)):
        penalty = 5 * (fault == "truncated")
        keep_or_relabel = [
            (penalty, "K", [(role, text)]),
            *((1 + penalty, "R", [(new_role, text)]) for new_role in ROLES),
        ]
        yield insertions
        yield [
            (2, "D", []),
            *([] if fault in ("blank", "duplicate") else keep_or_relabel),
        ]
    yield [*insertions, (10, "II", [(role, "") for role in ROLES])]


def _role_initials(lines) -> str:
    return "".join(role[:1] or "?" for role, _ in lines)


def repair_by_enumeration(rows):
    scripts = (tuple(zip(*choice)) for choice in product(*_candidate_edits(rows)))
    scripts = (
        (sum(costs), "".join(audits), sum(lines, []))
        for costs, audits, lines in scripts
    )
    return min(
        script
        for script in scripts
        if VALID_ROLE_PATTERN.fullmatch(_role_initials(script[2]))
    )


def repair_by_dynamic_programming(rows):
    """Find the cheapest edit script, keeping for each last role the best one that can still match the role pattern."""
    best, choices = [(0, "", [])], list(_candidate_edits(rows))
    for insertions, row_edits in zip(choices[::2], [*choices[1::2], [(0, "", [])]]):
        extended = sorted(
            tuple(a + b + c for a, b, c in zip(*parts))
            for parts in product(best, insertions, row_edits)
        )
        viable = [
            script
            for script in extended
            if any(
                VALID_ROLE_PATTERN.fullmatch(_role_initials(script[2]) + suffix)
                for suffix in ("", "a", "ua")
            )
        ]
        best = list(
            {
                _role_initials(script[2][-1:]): script for script in reversed(viable)
            }.values()
        )
    return min(
        script
        for script in best
        if VALID_ROLE_PATTERN.fullmatch(_role_initials(script[2]))
    )


def sort_turns(rows) -> list:
    filled = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))


def report(rows) -> tuple:
    """Return the expected report values for one conversation's ``(turn, role, text)`` rows."""
    rows = sort_turns(rows)
    turns, (cost, audit, lines) = {turn for turn, _, _ in rows} - {
        None
    }, repair_by_dynamic_programming(rows)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(find_faults(rows).count, ("blank", "duplicate", "truncated")),
        sum(
            previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
            for previous, current in pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, lines)).encode()).hexdigest(),
    )
