"""A Python model of the JSON document rules."""

import json
from decimal import Decimal


class Bad(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("duplicate key")
    return dict(pairs)


def _constant(name):
    raise Bad(name)


def parse(text):
    if text is None:
        return Bad
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_float=Decimal, parse_int=Decimal,
                          parse_constant=_constant)
    except (ValueError, Bad, RecursionError):
        return Bad


def same_type(a, b):
    kinds = (bool, Decimal, str, dict, list, type(None))
    return [isinstance(a, k) for k in kinds] == [isinstance(b, k) for k in kinds]


def equal(a, b):
    if not same_type(a, b):
        return False
    if isinstance(a, dict):
        return a.keys() == b.keys() and all(equal(a[k], b[k]) for k in a)
    if isinstance(a, list):
        return len(a) == len(b) and all(equal(x, y) for x, y in zip(a, b))
    return a == b


def contains(a, b, top=True):
    if isinstance(b, dict):
        return isinstance(a, dict) and all(k in a and contains(a[k], v, False) for k, v in b.items())
    if isinstance(b, list):
        return isinstance(a, list) and all(any(contains(x, y, False) for x in a) for y in b)
    if isinstance(a, list) and top:
        return any(not isinstance(x, (dict, list)) and equal(x, b) for x in a)
    return equal(a, b)


def has_key(doc, k):
    if isinstance(doc, dict):
        return k in doc
    if isinstance(doc, list):
        return any(isinstance(x, str) and x == k for x in doc)
    return isinstance(doc, str) and doc == k
