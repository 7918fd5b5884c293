"""Parse a natural-language question into a :class:`Request` using the star schema's glossary.

Each phrase is consumed as it is matched. A question with anything but stop words left over is rejected, since a wrong
answer is worse than none. Parsing follows these business conventions:

- All filters come from the question. Periods use the delivery date, and "last" is relative to the data.
- Means and medians exclude zeros, and prices that are inconsistent with the load's status.
- An amount per mile is the total amount divided by the total mileage, unless a mean or median is requested.
- A location without a direction matches either pickup or delivery.
"""

import re
from collections.abc import Iterable, Mapping

from lanewright.reports import requests
from lanewright.reports.requests import Measure, Request
from lanewright.schema import PRICE_METRICS, ZERO_CHECK_COLUMNS
from lanewright.warehouse.glossary import GLOSSARY

_PHRASES = {
    phrase: name
    for terms in GLOSSARY.values()
    for name, term in terms.items()
    for phrase in term.phrases
}
_AMOUNTS = {
    phrase: name for phrase, name in _PHRASES.items() if name in ZERO_CHECK_COLUMNS
}
_FLAGS = {
    phrase: name
    for phrase, name in _PHRASES.items()
    if re.search("^is_|^load_|_flag$", name)
}
_ATTRIBUTES = {
    phrase: name for phrase, name in _PHRASES.items() if phrase not in _AMOUNTS | _FLAGS
}
_STATISTICS = {
    "average": "avg",
    "mean": "avg",
    "median": "median",
    "maximum": "max",
    "minimum": "min",
    "total": "sum",
    "sum of": "sum",
}
_LANE_SIDE_BY_PREPOSITION = {
    "from": "pickup",
    "out of": "pickup",
    "into": "delivery",
    "to": "delivery",
    "in": None,
}
_MONTHS = "january february march april may june july august september october november december".split()
_PERIODS = {"year": "yearly|annual", "quarter": "quarterly", "month": "monthly"}
_STOP_WORDS = frozenset(
    "a across all among are by did do does each every for had has have how is list load loads of on over per s show "
    "that the there total volume was we were what which with".split()
)
# Patterns that are normalized or removed before a question is parsed.
_REWRITE_RULES = {
    "cities": "citys",
    "rate per mile": "price per mile",
    "(?:show|give|tell) me|in total|(?:available )?in the data|covered by the data": "",
}
_CONJUNCTION_PATTERN = " (?:versus|vs|and|or) "
_NAME_PLACEHOLDER_PATTERN = r"_\d+"
_LAST_FULL_MONTH = (
    "trunc(to_date(delivery_date), 'month') = (SELECT add_months(trunc(to_date(max(delivery_date)) + 1, 'month'), -1) "
    "FROM fact_load WHERE is_delivered)"
)


def _normalize_text(text: str) -> str:
    return " ".join(re.findall(r"\w+|[<>=%$]", text))


def _build_alternation(phrases: Iterable[str]) -> str:
    return "|".join(sorted(phrases, key=len, reverse=True))


_FLAG_PATTERN = _build_alternation(_FLAGS)
_ATTRIBUTE_PATTERN = _build_alternation(_ATTRIBUTES)
_LANE_SIDE_PATTERN = _build_alternation(_LANE_SIDE_BY_PREPOSITION)
_AMOUNT_PATTERN = rf"(?:(?P<statistic>{_build_alternation(_STATISTICS)}) )?"
_AMOUNT_PATTERN += rf"(?<!imputed )(?<!unresolved )(?P<amount>{_build_alternation(_AMOUNTS)})s?(?: per (?P<unit>mile|load))?"


class _QuestionParser:
    """Stateful parser that builds a request by consuming phrases from a question."""

    def __init__(self, text: str, states: Mapping[str, str]):
        self._names: list[str] = []
        masked_text = re.sub(r"(?s)(?<!\w)'(.*?)'(?!\w)", self._set_aside, text)
        self._text = _normalize_text(masked_text)
        for pattern, replacement in _REWRITE_RULES.items():
            self._text = _normalize_text(
                re.sub(rf"(?i)\b(?:{pattern})\b", replacement, self._text)
            )
        self._codes = {
            _normalize_text(name).lower(): code for code, name in states.items()
        }
        self._request = Request()

    def request(self) -> Request:
        """Parse the full question and return the request."""
        if not self._text:
            raise ValueError("The question is empty.")
        if self._take(
            "^(?:please )?(?:delete|remove|drop|update|set|change|insert|add|mark|cancel)"
        ):
            raise ValueError(
                "The star is read-only, and this asks for a change to its data."
            )
        is_comparison = bool(self._take("compare|comparison|differ|difference"))
        self._take(
            "including outliers|between" if is_comparison else "including outliers"
        )
        exclude_outliers = bool(
            self._take("(?:excluding|without|ignoring) (?:the )?outliers")
        )

        self._read_periods()
        self._read_members(is_comparison)
        rank_by_output_measure = self._read_ranking(exclude_outliers)
        has_explicit_measure = self._read_measure(exclude_outliers)
        if rank_by_output_measure:
            self._request.ranking = self._request.shown
        self._read_flags()
        self._read_groups()
        if unknown_words := [
            word
            for word in self._text.replace(";", " ").lower().split()
            if word not in _STOP_WORDS
        ]:
            raise ValueError(
                f"The star's glossary has nothing for: {' '.join(unknown_words)}"
            )
        if (is_comparison or not has_explicit_measure) and not (
            self._request.groups or self._request.period
        ):
            raise ValueError(
                "The question names no number to give, or no sides to compare."
            )
        return self._request

    def _set_aside(self, match: re.Match) -> str:
        self._names.append(match[1])
        return f" _{len(self._names) - 1} "

    def _take(self, pattern: str) -> re.Match | None:
        if match := re.search(rf"\b(?:{pattern})\b", self._text, re.IGNORECASE):
            self._text = f"{self._text[: match.start()]};{self._text[match.end() :]}"
        return match

    def _read_periods(self) -> None:
        request = self._request
        if self._take("(?:(?:in|during) (?:the )?)?last (?:full )?month"):
            request.require("delivery_date", _LAST_FULL_MONTH)
        if date_match := self._take(
            rf"(?:in|during|for) (?:({_build_alternation(_MONTHS)}) |q([1-4]) )?([12]\d\d\d)"
        ):
            month, quarter, year = date_match.groups()
            month_offset, num_months = 0, 12
            if month:
                month_offset = _MONTHS.index(month.lower())
                num_months = 1
            elif quarter:
                month_offset, num_months = 3 * int(quarter) - 3, 3
            start = f"TIMESTAMP_NTZ '{year}-{month_offset + 1:02}-01'"
            end = f"{start} + INTERVAL {num_months} MONTH"
            request.require(
                "delivery_date", f"delivery_date >= {start} AND delivery_date < {end}"
            )
        if self._take("(?:trend|changed?)(?: in)?|over time"):
            self._take("(?:over|across) (?:time|the (?:whole )?period)")
            request.period, request.trend = "month", True
        for unit, adjective in _PERIODS.items():
            if match := self._take(f"({adjective})|(?:by|per|each) {unit}"):
                request.period, request.trend = unit, request.trend or bool(match[1])
                break

    def _read_members(self, is_comparison: bool) -> None:
        """Parse company, location, lane type and status filters. Multiple values of one kind may form a comparison."""

        def build_list_pattern(item_pattern: str) -> str:
            return f"((?:{item_pattern})(?:{_CONJUNCTION_PATTERN}(?:{item_pattern}))*)"

        def add_filter(
            columns: list[str], values_text: str, as_sides: bool = False
        ) -> None:
            values = [
                self._value(token)
                for token in re.split(f"(?i){_CONJUNCTION_PATTERN}", values_text)
            ]
            as_sides = (
                as_sides or is_comparison or not re.search(r"(?i) or ", values_text)
            )
            self._request.select(columns, values, as_sides and len(values) > 1)

        def get_lane_columns(preposition: str, suffix: str) -> list[str]:
            return [
                f"{side}_{suffix}"
                for side in ("pickup", "delivery")
                if _LANE_SIDE_BY_PREPOSITION[preposition.lower()] in (side, None)
            ]

        for name in sorted(self._codes, key=len, reverse=True):
            self._text = re.sub(
                rf"(?i)\b{re.escape(name)}\b", self._codes[name], self._text
            )
        state_pattern = "(?-i:[A-Z]{2})"
        while match := self._take(
            f"((?:pickup|origin|delivery|destination) state)s? {build_list_pattern(state_pattern)}"
        ):
            add_filter([_ATTRIBUTES[match[1].lower()]], match[2])
        while match := self._take(
            f"({_ATTRIBUTE_PATTERN})s? {build_list_pattern(_NAME_PLACEHOLDER_PATTERN)}"
        ):
            add_filter([_ATTRIBUTES[match[1].lower()]], match[2])
        while match := self._take(
            f"({_LANE_SIDE_PATTERN}) (?:the )?citys? (?:of )?{build_list_pattern(_NAME_PLACEHOLDER_PATTERN)}"
        ):
            add_filter(get_lane_columns(match[1], "city"), match[2])
        while match := self._take(
            f"({_LANE_SIDE_PATTERN}) (?:(?:the )?state (?:of )?)?{build_list_pattern(state_pattern)}"
        ):
            add_filter(get_lane_columns(match[1], "state"), match[2])
        if match := self._take(build_list_pattern("intrastate|interstate")):
            add_filter(["lane_type"], match[1].lower(), as_sides=True)
        if self._take(
            f"delivered(?: loads)?{_CONJUNCTION_PATTERN}cancell?ed|cancell?ed(?: loads)?{_CONJUNCTION_PATTERN}delivered"
        ):
            self._request.select(["status"], ["delivered", "cancelled"], as_sides=True)

    def _value(self, token: str) -> str:
        return (
            self._names[int(token[1:])]
            if re.fullmatch(_NAME_PLACEHOLDER_PATTERN, token)
            and int(token[1:]) < len(self._names)
            else token
        )

    def _read_ranking(self, exclude_outliers: bool) -> bool:
        """Parse the ranking measure, which may differ from the output measure. Return True if a ranking omits it."""
        request = self._request
        if min_match := self._take(rf"at least (\d+) (?:({_FLAG_PATTERN}) )?loads"):
            request.minimum = requests.count_of(
                _FLAGS.get((min_match[2] or "").lower())
            ), int(min_match[1])
        measure_pattern = rf"(?:{_AMOUNT_PATTERN}|(?:number of )?(?:(?P<flag>{_FLAG_PATTERN}) )?(?:loads|volume))"
        direction_match = self._take("top|(bottom)")
        limit_match = self._take(rf"\d+(?= (?:{_ATTRIBUTE_PATTERN}))")
        superlative_match = self._take(
            f"(?:most|highest|largest|(?P<low>least|lowest|fewest|smallest)) {measure_pattern}"
        )
        if (
            measure_match := superlative_match
            or direction_match
            and self._take(f"by {measure_pattern}")
        ):
            count_measure = requests.count_of(
                _FLAGS.get((measure_match["flag"] or "").lower())
            )
            request.ranking = (
                _parse_amount_measure(measure_match, exclude_outliers)
                if measure_match["amount"]
                else count_measure
            )
        elif direction_match:
            request.ranking = requests.count_of(None)
        elif limit_match:
            raise ValueError(
                f"The question does not say by what to choose {limit_match[0]}."
            )
        if request.ranking:
            if not (entity_match := self._take(f"({_ATTRIBUTE_PATTERN})(s)?")):
                raise ValueError(
                    "A ranking needs something to rank, such as shippers or lanes."
                )
            request.groups.append(_ATTRIBUTES[entity_match[1].lower()])
            request.ascending = bool(
                superlative_match["low"] if superlative_match else direction_match[1]
            )
            request.size = (
                int(limit_match[0]) if limit_match else None if entity_match[2] else 1
            )
            if request.period and not request.trend:
                raise ValueError(
                    "A ranking by period is ambiguous: name one period, or ask for the leader's trend."
                )
        return bool(direction_match and not measure_match)

    def _read_measure(self, exclude_outliers: bool) -> bool:
        """Parse the output measure. If none is given, default to the ranking measure or a count and return False."""
        request, is_explicit = self._request, True
        if self._take("percentage|percent|share"):
            if not (
                flag_match := self._take(
                    f"(?:was|were|is|are|has|have) ({_FLAG_PATTERN})(?!.* (?:{_FLAG_PATTERN}))"
                )
            ):
                raise ValueError(
                    "A share needs something that loads are, such as cancelled."
                )
            request.shown = requests.share_of(_FLAGS[flag_match[1].lower()])
        elif distinct_match := self._take(
            f"(?:how many|number of) (?:different |distinct )?({_ATTRIBUTE_PATTERN})s"
        ):
            request.shown = requests.distinct_count_of(
                _ATTRIBUTES[distinct_match[1].lower()]
            )
        elif self._take(
            rf"(?:how many|number of|count of|total)(?=[ ;]+(?:(?:{_FLAG_PATTERN}) )?loads)"
        ):
            request.shown = requests.count_of(None)
        elif amount_match := self._take(_AMOUNT_PATTERN):
            request.shown = _parse_amount_measure(amount_match, exclude_outliers)
        elif self._take("volume"):
            request.shown = requests.count_of(None)
        else:
            request.shown, is_explicit = (
                request.ranking or requests.count_of(None),
                False,
            )
        if exclude_outliers and not any(
            "outlier" in part for part in request.shown.parts
        ):
            request.require(
                "outliers",
                " AND ".join(f"NOT {metric}_outlier_flag" for metric in PRICE_METRICS),
            )
        return is_explicit

    def _read_flags(self) -> None:
        while match := self._take(_FLAG_PATTERN):
            flag = _FLAGS[match[0].lower()]
            self._request.require(
                "status" if flag in ("is_delivered", "load_was_cancelled") else flag,
                flag,
            )

    def _read_groups(self) -> None:
        request = self._request
        while match := self._take(
            f"(?:by|per|each|every|and|which|among) ({_ATTRIBUTE_PATTERN})s?"
        ):
            if (attribute := _ATTRIBUTES[match[1].lower()]) not in request.groups:
                request.groups.append(attribute)
        if (
            request.ranking
            and len(request.groups) > 1
            or request.minimum
            and not request.groups
        ):
            raise ValueError(
                "A ranking or a minimum needs exactly one kind of thing to apply to."
            )


def _parse_amount_measure(match: re.Match, exclude_outliers: bool) -> Measure:
    statistic, amount, unit = (
        (match[group] or "").lower() for group in ("statistic", "amount", "unit")
    )
    agg_func = _STATISTICS.get(statistic, "avg" if unit == "load" else "sum")
    return requests.amount_of(
        agg_func, _AMOUNTS[amount], unit == "mile", exclude_outliers
    )


def translate(text: str, states: Mapping[str, str]) -> str:
    """Translate a natural-language question to SQL.

    Supports counts, percentages, sums, means, medians, minimums and maximums: overall, grouped, ranked, compared or
    as a trend.

    ``states`` maps state codes to names, so a question can use either. Codes must be uppercase, and companies, cities
    and equipment types must be single-quoted. Raises ``ValueError`` if the question cannot be parsed.
    """
    return _QuestionParser(text, states).request().statement()
