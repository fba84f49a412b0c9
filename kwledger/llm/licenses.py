"""Licence notices, recognised sentence by sentence.

Comment marks are taken out and the text is cut into sentences, also where a
known sentence begins after a colon, a semicolon or no mark at all. Each sentence
is normalised and mapped to the identifier of a known licence sentence, and the
sequence of identifiers is matched against the rules from the longest to the
shortest. What a rule matches is used up, so a sentence counts for one licence only.

Licence texts are often wrapped at a line width, but a notice can also be a line
among others. Both readings of the line ends are tried and the one that
recognises more sentences counts. Repeated rows are scanned each by itself. Everything runs as built-in Spark
expressions. Null and empty texts have no licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Comes before wildcards, which could take in a negation: "is not dedicated to the public domain".
_AFFIRMED = "(?!.{0,80}\\b(not|never|no longer|isnt|arent|wasnt|cannot|nor)\\b)"

# The GNU licences: family, its name before "general public license", and versions as they are written.
GNU = (
    ("GPL", "", ("2.0", "3.0")),
    ("LGPL", "(lesser |library )", ("2.0", "2.1", "3.0")),
    ("AGPL", "affero ", ("3.0",)),
)
_LATER = "or,? (\\(?at your option\\)?,? )?(any )?(later|newer|greater)"


def _gnu_sentences() -> list[tuple[str, str, str]]:
    """Licence, identifier and pattern of the sentences that grant or name a GNU licence."""
    found = []
    for family, name, versions in GNU:
        for version in versions:
            major, minor = version.split(".")
            number = f"(version |v)\\.? ?{major}" + ("(\\.0)?" if minor == "0" else f"\\.{minor}") + "(?!\\.?\\d)"
            title = f"gnu {name}general public licen[sc]e"
            grant = f"{_AFFIRMED}.{{1,80}}free software.{{0,20}}you can redistribute it and/or modify it under the terms of (?=.*{number})"
            named = f"{_AFFIRMED}(this .{{1,60}} is )?(licensed|released|distributed) under (the terms of )?(the )?{title},? \\(?{number}\\)?( of the licen[sc]e)?"
            marks = f"{family}{major}{minor}"
            found += [
                (f"{family}-{version}-or-later", f"{marks}LaterGrant", f"{grant}(?=.*{_LATER}).*{title}.*"),
                (f"{family}-{version}-only", f"{marks}OnlyGrant", f"{grant}(?!.*{_LATER}).*{title}.*"),
                (f"{family}-{version}-or-later", f"{marks}LaterName", f"{named},? {_LATER}( versions?)?"),
                (f"{family}-{version}-only", f"{marks}OnlyName", f"{named},? only"),
                (f"{family}-{version}", f"{marks}Name", named),
            ]
    return found


_GNU_SENTENCES = _gnu_sentences()

# Identifier and pattern of each known sentence, after normalisation (lower case, words parted by one space).
SENTENCES = (
    ("ApacheV2", _AFFIRMED + "((this .{1,60} is )?licensed under|(.{1,60} )?licenses? this file to you under) the apache licen[sc]e,? (version )?2\\.0( \\(?the license\\)?)?"),
    ("ApacheUse", "you may not use this file except in compliance with the license"),
    ("ApacheCopy", "you may obtain a copy of the license at( .{1,120})?"),
    ("ApacheWarranty", "unless required by applicable law or agreed to in writing, software distributed under the license is distributed on an as is basis.*"),
    ("ApacheSee", "see the license for the specific language governing permissions and limitations under the license"),
    ("MitName", _AFFIRMED + "(this .{1,60} is |code is )?(released|licensed|distributed|available) under the (terms of the )?mit licen[sc]e"),
    ("MitGrant", "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.*"),
    ("MitNotice", "the above copyright notice and this permission notice( \\(including the next paragraph\\))? shall be included in all copies or substantial portions of the software"),
    ("MitWarranty", "the software is provided as is, without warranty of any kind.*"),
    ("IscGrant", "permission to use, copy, modify, and/?(or)? ?distribute this software for any purpose with or without fee is hereby granted.*"),
    ("IscWarranty", "the software is provided as is and the author disclaims all warranties.*"),
    ("BsdGrant", "redistribution and use in source and binary forms, with or without modification, are permitted.*"),
    ("BsdSource", "(1\\. |- |\\* )?redistributions of source code must retain the above copyright notice.*"),
    ("BsdBinary", "(2\\. |- |\\* )?redistributions in binary form must reproduce the above copyright notice.*"),
    ("BsdEndorse", "(3\\. |- |\\* )?neither the name of .{1,200} may be used to endorse or promote products.*"),
    ("BsdWarranty", "this software is provided by .{1,200} as is and any express or implied warranties.*"),
    ("BsdName", _AFFIRMED + "(this .{1,60} is )?(released|licensed|distributed) under the (new |3-clause |2-clause )?bsd licen[sc]e"),
    ("MplV2", "this source code form is subject to the terms of the mozilla public license, v\\. 2\\.0"),
    ("CcByNc4", _AFFIRMED + "(this .{1,60} is )?licensed under (a |the )?(cc by-nc 4\\.0|creative commons attribution-noncommercial 4\\.0 international)( licen[sc]e)?"),
    ("CcBySa4", _AFFIRMED + "(this .{1,60} is )?licensed under (a |the )?(cc by-sa 4\\.0|creative commons attribution-sharealike 4\\.0 international)( licen[sc]e)?"),
    ("CcBy4", _AFFIRMED + "(this .{1,60} is )?licensed under (a |the )?(cc by 4\\.0|creative commons attribution 4\\.0 international)( licen[sc]e)?"),
    ("UnlicenseRelease", "this is free and unencumbered software released into the public domain"),
    ("EplV2", _AFFIRMED + ".{1,80} made available under the terms of the eclipse public license,? (- )?(version |v\\.? ?)?2\\.0.*"),
    ("EplV1", _AFFIRMED + ".{1,80} made available under the terms of the eclipse public license,? (- )?(version |v\\.? ?)?1\\.0.*"),
    ("ZlibWarranty", "this software is provided as-is, without any express or implied warranty"),
    ("ZlibGrant", "permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely.*"),
    ("GnuWarranty", "th(is|e) .{1,60} is distributed in the hope that it will be useful, but without any warranty.*"),
    *((identifier, pattern) for _, identifier, pattern in _GNU_SENTENCES),
    ("Cc0", _AFFIRMED + ".{0,80}(dedicated to the public domain|cc0 1\\.0).*"),
    ("AllRights", "(copyright .{1,120} )?all rights reserved"),
)

# Licence and the sentences that state it, in their order. The longest rules come first.
RULES = (
    ("BSD-3-Clause", ("BsdGrant", "BsdSource", "BsdBinary", "BsdEndorse", "BsdWarranty")),
    ("Apache-2.0", ("ApacheV2", "ApacheUse", "ApacheCopy", "ApacheWarranty", "ApacheSee")),
    ("BSD-2-Clause", ("BsdGrant", "BsdSource", "BsdBinary", "BsdWarranty")),
    ("MIT", ("MitGrant", "MitNotice", "MitWarranty")),
    ("ISC", ("IscGrant", "IscWarranty")),
    ("Unlicense", ("UnlicenseRelease", "MitWarranty")),
    ("Zlib", ("ZlibWarranty", "ZlibGrant")),
    *((name, (identifier, "GnuWarranty")) for name, identifier, _ in _GNU_SENTENCES if identifier.endswith("Grant")),
    ("Apache-2.0", ("ApacheV2",)),
    ("MIT", ("MitName",)),
    ("BSD", ("BsdName",)),
    *((name, (identifier,)) for name, identifier, _ in _GNU_SENTENCES),
    ("Unlicense", ("UnlicenseRelease",)),
    ("EPL-2.0", ("EplV2",)),
    ("EPL-1.0", ("EplV1",)),
    ("MPL-2.0", ("MplV2",)),
    ("CC-BY-NC-4.0", ("CcByNc4",)),
    ("CC-BY-SA-4.0", ("CcBySa4",)),
    ("CC-BY-4.0", ("CcBy4",)),
    ("CC0-1.0", ("Cc0",)),
    (None, ("AllRights", "|")),  # the copyright line of a licence found above
    ("Proprietary", ("AllRights",)),
)

# First words of known sentences, which can follow another sentence without a full stop.
OPENINGS = (
    "you may not use this file except", "you may obtain a copy of the license at",
    "unless required by applicable law or agreed", "see the license for the specific language",
    "permission is hereby granted, free of charge", "the above copyright notice and this permission notice (\\(|shall)",
    "the software is provided .?.?as is", "permission to use, copy, modify,", "redistribution and use in source and binary",
    "redistributions of source code must", "redistributions in binary form must", "neither the name of",
    "this software is provided by", "this \\w+ is free software", "this \\w+ is distributed in the hope",
    "(?-i:Licensed) under the", "(?-i:This) source code form is subject",
)

# Every known sentence holds one of these, so other texts and sentences need no further look.
HINT = "(?i)licen[sc]e|permission|redistribut|warrant|copyright|rights reserved|public domain|cc0"

_OPENING = f"\\b(?=(?i:{'|'.join(OPENINGS)}))".replace(" ", "\\s+")
_SENTENCE_END = f"(?<=[.!?])\\s+(?=[^\\s\\d])|\\n\\s*\\n|{_OPENING}"
_COMMENT_MARK = "(?m)^[ \\t]*+(//[/!]*+|#++|/?\\*++/?|--++>?|;++|%++|<!--++)|(?<!\\*)\\*++/?(?=[ \\t]*+$)|-->"


def _normalised(sentence: Column) -> Column:
    """Lower case, without quotes and the closing stop; words parted by one space."""
    unquoted = F.regexp_replace(F.lower(sentence), "[\"'“”‘’`]", "")
    return F.regexp_replace(F.regexp_replace(unquoted, "\\s+", " "), "^ | ?[.!;:,]* ?$", "")


def _identifier(sentence: Column) -> Column:
    first, *rest = SENTENCES
    found = F.when(sentence.rlike(f"^({first[1]})$"), first[0])
    for name, pattern in rest:
        found = found.when(sentence.rlike(f"^({pattern})$"), name)
    return found


def _identifiers(text: Column, ends: str) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    hinted = F.filter(F.split(text, ends), lambda s: s.rlike(HINT))
    return F.filter(F.transform(hinted, lambda s: _identifier(_normalised(s))), lambda i: i.isNotNull())


def _match_rules(identifiers: Column) -> Column:
    """Licences whose rules match, and how many identifiers no rule used."""
    mark = lambda names: "".join(f" {n} " for n in names)
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(mark(ids)).alias("ids")) for name, ids in RULES))
    joined = F.array_join(F.transform(identifiers, lambda i: F.concat(F.lit(" "), i, F.lit(" "))), "")
    start = F.struct(
        F.regexp_replace(joined, "( AllRights ){2,}", " AllRights ").alias("left"),
        F.array().cast("array<string>").alias("licenses"),
    )
    step = lambda seen, rule: F.struct(
        F.replace(seen["left"], rule["ids"], F.lit(" | ")).alias("left"),
        F.when(F.contains(seen["left"], rule["ids"]), F.array_union(seen["licenses"], F.array(rule["name"])))
        .otherwise(seen["licenses"])
        .alias("licenses"),
    )
    finish = lambda seen: F.struct(
        F.array_compact(seen["licenses"]).alias("licenses"), F.regexp_count(seen["left"], F.lit("[A-Za-z0-9]+")).alias("n_unmatched")
    )
    return F.aggregate(rules, start, step, finish)


def license_scan(docs: DataFrame) -> DataFrame:
    """doc_id, the recognised sentences, the licences they state, and how many sentences no rule used."""
    none = F.array().cast("array<string>")
    plain = F.regexp_replace("text", _COMMENT_MARK, " ")
    hinted = docs.select("doc_id", F.when(F.col("text").rlike(HINT), plain).alias("text"))
    read = hinted.select(
        "doc_id",
        F.coalesce(_identifiers(F.col("text"), _SENTENCE_END), none).alias("wrapped"),
        F.coalesce(_identifiers(F.col("text"), _SENTENCE_END + "|\\n"), none).alias("by_line"),
    )
    longer = F.when(F.size("wrapped") > F.size("by_line"), F.col("wrapped")).otherwise(F.col("by_line"))
    found = read.select("doc_id", longer.alias("sentences"))
    return found.select("doc_id", "sentences", _match_rules(F.col("sentences")).alias("m")).select("doc_id", "sentences", "m.*")
