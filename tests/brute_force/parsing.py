"""Reference parsers for requests, gold objects and topic files, using only the standard library."""

import json
import math
import re

TEXT_DEFAULTS = {
    "SourcePrefix": "",
    "SourceTable": "",
    "LanguageCode": "en",
    "CountryCode": "",
}


def parse_json_object(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def decoded(content):
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None


def all_strings_or_none(values):
    return all(isinstance(value, str | None) for value in values)


def parse_folder_name(key, folder="documents"):
    parts = key.split("/", 3)
    if (
        len(parts) == 4
        and parts[0]
        and parts[1] == folder
        and re.fullmatch(r"id=\w+", parts[2], re.ASCII)
        and parts[3]
    ):
        return f"{parts[0]}-{parts[2][3:]}"
    return None


def topics(content):
    parsed = parse_json_object(decoded(content))
    for topic in (parsed or {}).values():
        if not isinstance(topic, dict):
            return None
        documents = topic.get("documents")
        phrases = topic.get("keyphrases")
        if not isinstance(documents, dict | None) or not isinstance(
            phrases, list | None
        ):
            return None
        if not all_strings_or_none([*(documents or {}).values(), *(phrases or [])]):
            return None
    return parsed


def parse_request(row):
    """Parse a raw request into its state and settings, in the column order of a registered request."""
    body = {
        name: value
        for name, value in (parse_json_object(row["body"]) or {}).items()
        if value is not None
    }

    def get_string(name, default=None):
        if not isinstance(value := body.get(name, default), str):
            raise ValueError(name)
        return value

    def get_number(name, default, number_type, bound):
        value = body.get(name, default)
        if isinstance(value, float) and value.is_integer():
            value = int(value)
        if (
            not re.fullmatch(r"[-+.0-9eE]+", str(value))
            or not -bound <= number_type(str(value)) < bound
        ):
            raise ValueError(name)
        return number_type(str(value))

    try:
        name = get_string("CorpusName")
        prefix, table, language, country = (
            get_string(*field) for field in TEXT_DEFAULTS.items()
        )
        start = get_number("StartTimestamp", 946684800, int, 2**63)
        end = get_number(
            "EndTimestamp", math.floor(row["received_at"].timestamp()), int, 2**63
        )
        metric = get_string("DistanceMetric", "cosine")
        top_k = get_number("TopK", 100, int, 2**31)
        threshold = get_number("DistanceThreshold", 0.30, float, 1e308)
        max_length = get_number("MaxLength", 10, int, 2**31)
        tag = get_string("Tag", name)
        pattern = get_string("PosPattern", "")
        if max_length < 2 or metric not in (
            "cosine",
            "euclidean",
            "l1",
            "l2",
            "manhattan",
        ):
            raise ValueError("range")
    except ValueError:
        return ("REJECTED",) + (None,) * 13
    is_valid = (
        start < end
        and len(language) == 2
        and len(country) in (0, 2)
        and top_k >= 1
        and (prefix or table)
    )
    start, end = (bound * 1000 if bound < 10**10 else bound for bound in (start, end))
    state = "CREATING" if is_valid else "FAILED"
    return (
        state,
        name,
        tag,
        prefix,
        table,
        language,
        country,
        start,
        end,
        metric,
        top_k,
        threshold,
        max_length,
        pattern,
    )
