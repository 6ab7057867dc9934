"""Find license statements by matching templates with optional and replaceable parts.

A template is the wording of a license statement with two kinds of markup:
``<<beginOptional>> ... <<endOptional>>`` may be missing, and
``<<var;words=N>>`` stands for up to N words of any kind. Each template is
compiled into an automaton over words, which accepts only texts whose
mandatory wording is exactly the template's.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from revlens.llm.texts import plain_words, with_results

#: Phrases that point to a license wherever they stand.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Statements that grant a license. A phrase above is only a mention.
LICENSE_TEMPLATES = {
    "grant:apache-2.0": "Licensed under the Apache License, Version 2.0 <<beginOptional>> (the \"License\") <<endOptional>>",
    "grant:gpl": "<<beginOptional>> This <<var;words=3>> is <<endOptional>> licensed under the"
    " <<beginOptional>> terms of the <<endOptional>> GNU General Public License"
    " <<beginOptional>> as published by the Free Software Foundation; either <<endOptional>> version <<var;words=1>>",
    "grant:cc-by": "Licensed under <<beginOptional>> a <<endOptional>> CC BY <<var;words=2>> 4.0",
    "grant:mit": "<<beginOptional>> Released <<endOptional>> under the MIT License",
    "grant:mit-full": "Permission is hereby granted, free of charge, to any person obtaining a copy of"
    " <<beginOptional>> this software and associated documentation files (the \"Software\") <<endOptional>>"
    " <<var;words=12>> to deal in the Software without restriction",
    "grant:isc": "Permission to use, copy, modify, and <<beginOptional>> /or <<endOptional>> distribute this software"
    " for any purpose with or without fee is hereby granted",
    "grant:bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met",
}

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+))>>")


class TemplateAutomaton:
    """States are places in the template; state ``accept`` follows its last word."""

    def __init__(self, template: str) -> None:
        self.on_word: list[dict[bytes, int]] = [{}]
        self.on_any: list[set[int]] = [set()]
        self.free: list[set[int]] = [set()]
        runs, opened, mandatory = [[]], [], True
        for i, part in enumerate(re.split(r"(<<[^>]*>>)", template)):
            if i % 2 == 0:
                for word in plain_words(part):
                    here = self._add()
                    self.on_word[here - 1][word] = here
                    if mandatory:
                        runs[-1].append(word)
                continue
            mark = _MARKUP.fullmatch(part)
            if not mark:
                raise ValueError(f"Unknown markup {part}")
            runs.append([])
            if mark[1] == "beginOptional":
                opened.append(len(self.free) - 1)
            elif mark[1] == "endOptional":
                self.free[opened.pop()].add(len(self.free) - 1)
            else:
                first = len(self.free) - 1
                for _ in range(int(mark[2])):
                    here = self._add()
                    self.on_any[here - 1].add(here)
                for state in range(first, len(self.free) - 1):
                    self.free[state].add(len(self.free) - 1)
            mandatory = not opened
        if opened:
            raise ValueError("An optional part isn't closed")
        self.accept = len(self.free) - 1
        #: Words that every accepted text holds next to each other.
        self.anchor = b" " + b" ".join(max(runs, key=len)) + b" "
        self.first = self._reach({0})
        if self.accept in self.first:
            raise ValueError("A template needs mandatory words")

    def _add(self) -> int:
        for states in (self.on_word, self.on_any, self.free):
            states.append(type(states[0])())
        return len(self.free) - 1

    def _reach(self, states: set[int]) -> set[int]:
        found, todo = set(states), list(states)
        while todo:
            new = self.free[todo.pop()] - found
            found |= new
            todo += new
        return found

    def accepts(self, words: list[bytes], at: int) -> bool:
        """Whether words from place ``at`` on begin with a text of the template."""
        states = self.first
        for word in words[at:]:
            after = {self.on_word[s][word] for s in states if word in self.on_word[s]}
            for s in states:
                after |= self.on_any[s]
            if not after:
                return False
            states = self._reach(after)
            if self.accept in states:
                return True
        return False

    def found_in(self, words: list[bytes]) -> bool:
        starts = {w for s in self.first for w in self.on_word[s]}
        anywhere = any(self.on_any[s] for s in self.first)
        return any((anywhere or w in starts) and self.accepts(words, i) for i, w in enumerate(words))


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """License mentions and grants in every whole text.

    Gives the number of words, of all places where a phrase stands, the first
    and last word at which one starts (NULL if none), the labels of the
    phrases, all labels with those of accepted templates, and a score: 1 for
    a grant, 0.5 for a mere mention, else 0. A NULL text counts as empty.
    """
    def start():
        automata = {label: TemplateAutomaton(t) for label, t in templates.items()}
        sought = {b" " + b" ".join(plain_words(p)) + b" ": label for p, label in phrases.items()}

        def scan(texts: list[str]) -> list[tuple]:
            rows = []
            for t in texts:
                words = plain_words(t)
                line = b" " + b" ".join(words) + b" "
                places, mentioned = [], set()
                for phrase, label in sought.items():
                    at, before, word = line.find(phrase), 0, 0
                    while at >= 0:
                        word += line.count(b" ", before, at)
                        places.append(word)
                        mentioned.add(label)
                        at, before = line.find(phrase, at + 1), at
                granted = {
                    label for label, a in automata.items() if a.anchor in line and a.found_in(words)
                }
                rows.append((
                    len(words), len(places), min(places, default=None), max(places, default=None),
                    ",".join(sorted(mentioned)), ",".join(sorted(mentioned | granted)),
                    1.0 if granted else 0.5 if mentioned else 0.0,
                ))
            return rows

        return scan

    results = {
        "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
        "base_labels": "string", "labels": "string", "score": "double",
    }
    return with_results(docs, [key], text, results, start)
