"""The triage cascade for one parsed record at a time, in plain Python."""

from __future__ import annotations

import math

from revlens.functions.text import match_text

PREFILTERED = ("ksa_etimad", "ksa_forsah", "oman_it_tenderboard")


def lexicon_lists(lexicon_rows):
    lists = {}
    for list_name, ord_, phrase in sorted(set(lexicon_rows), key=lambda r: (r[0], r[1], r[2])):
        lists.setdefault(list_name, []).append((ord_, phrase, match_text(phrase)))
    return lists


def find(text_key, entries):
    """The first entry whose tokens stand side by side in the text."""
    tokens = text_key.split()
    for _, phrase, key in entries:
        wanted = key.split()
        if wanted and any(tokens[i:i + len(wanted)] == wanted for i in range(len(tokens))):
            return phrase
    return None


def score(text_key, weights):
    total = weights.get("__bias__", 0.0)
    for tok in (text_key.split(" ") if text_key else []):
        if tok != "__bias__":
            total += weights.get(tok, 0.0)
    return total


def label_of(s):
    if math.isnan(s):
        return 0
    if abs(s) < 0.15:
        return 2
    return 1 if s > 0 else 0


def classify(record, lists, weights):
    src, title, context, activity = record.record_source, record.title, record.context, record.activity
    tkey, ckey, akey, catkey = record.title_key, record.context_key, record.activity_key, record.category_key
    get = lambda name: lists.get(name, [])
    exact = any(tkey == k for _, _, k in get("source_review_exact"))
    if not title and not context:
        return 2, "missing_text", "", None
    if src in PREFILTERED:
        if exact:
            return 2, "source_review", "ambiguous_exact_title", None
        for name, label, method in (("source_review", 2, "source_review"), ("nontech", 0, "source_guard"),
                                    ("tech", 1, "source_tech_rule")):
            hit = find(tkey, get(name))
            if hit:
                return label, method, hit, None
        if src == "ksa_etimad":
            if akey and match_text("تقنية المعلومات") not in akey:
                return 2, "source_review", f"etimad_activity={activity}", None
            return 1, "source_rule", "etimad_it_activity", None
        if src == "oman_it_tenderboard":
            if match_text("خدمات تقنية المعلومات") in catkey:
                return 1, "source_rule", "oman_it_category", None
            return 2, "source_review", "oman_category_not_confirmed", None
        return 1, "source_rule", "forsah_it_category_after_guards", None
    for key, with_review in ((tkey, True), (ckey, False)):
        tech, non = find(key, get("tech")), find(key, get("nontech"))
        if tech and non:
            return 2, "rule_conflict", f"TECH={tech} | NONTECH={non}", None
        if tech:
            return 1, "tech_rule", tech, None
        if non:
            return 0, "nontech_rule", non, None
        if with_review:
            rev = find(key, get("global_review"))
            if rev:
                return 2, "review_rule", rev, None
    s = score(tkey if title else ckey, weights)
    lab = label_of(s)
    return lab, "model_review" if lab == 2 else "model", "", s
