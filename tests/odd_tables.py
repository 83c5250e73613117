"""Edge-case input tables. All data, including the malformed lines, is synthetic."""

from datetime import timedelta

from tests.support import NOON, PITCHES, VOCABULARY, beam, clip, decoded, make_recording
from voxmill import schemas

HOUR = timedelta(hours=1)
MANIFEST_HEADER = "\t".join(schemas.MANIFEST.names)
LARGE = "lab/asr-large"
EDGE_CASE_TEXTS = [
    *(
        'a "b"',
        '""',
        "a\tb",
        " pad ",
        "null",
        "a\nb",
        "a\r\nb",
        "\\",
        '\\"',
        "#",
        '"a\0b',
    ),
    *("ŵ", "w\u0302", "\U0001f600", "\uffff"),
]


def make_manifest_line(**overrides: str) -> str:
    row = (
        dict.fromkeys(schemas.MANIFEST.names, "")
        | dict(clip_id="a.wav", duration="1.5", language="cy")
        | overrides
    )
    return "\t".join(row.values())


def one_hot_logits(*tokens: str) -> list[list[float]]:
    return [
        [5.0 if token == target else 0.0 for token in VOCABULARY.tokens]
        for target in tokens
    ]


_MANIFEST_LINES = [
    MANIFEST_HEADER,
    make_manifest_line(transcript='"tab\there ""quoted"""', language_isreliable="1.0"),
    make_manifest_line(transcript="second text of the same id", duration="5.9999e1"),
    "",
    MANIFEST_HEADER,
    make_manifest_line(
        clip_id="", transcript="null", language="CY", language_isreliable="0"
    ),
    make_manifest_line(clip_id="", transcript="nan", duration=""),
    make_manifest_line(
        clip_id="b.wav",
        transcript=' back\\slash and 5" ',
        duration="360000",
        language="en",
    ),
    make_manifest_line(
        clip_id="c.wav", transcript='"' + 'long "" ' * 5000 + '"', duration='".5"'
    ),
    make_manifest_line(clip_id="d.wav", transcript='""', source_name='"lone\rreturn"'),
    make_manifest_line(clip_id="open.wav", transcript='"never closed'),
    make_manifest_line(clip_id="after.wav", transcript='"closed" early'),
    make_manifest_line(clip_id="comma.wav", duration="1,5"),
    make_manifest_line(clip_id="word.wav", confidence="NaN"),
    make_manifest_line(clip_id="suffix.wav", end_time="1d"),
    make_manifest_line(clip_id="padded.wav", start_time=" 1"),
    make_manifest_line(clip_id="flag.wav", language_isreliable="True"),
    make_manifest_line(clip_id="extra.wav") + "\tone more",
    "cut.wav\tshort",
]

EDGE_CASE_TABLES = {
    "channel_lines": [
        (1, "# wanted"),
        (2, "news"),
        (3, " \t\u00a0"),
        (4, "  # indented"),
        (7, "\u00a0news/streams\t"),
        (8, "News"),
        (9, "news \r"),
        (12, "c#"),
        (13, ""),
    ],
    "channel_videos": [
        ("news", "v1", "fetched", NOON),
        ("news", "V1", "old", NOON),
        ("news", "V1", "new a", NOON + HOUR),
        ("news", "V1", "new b", NOON + HOUR),
        ("news", "V1", None, NOON + 2 * HOUR),
        ("news", None, "hidden", NOON),
        ("news/streams", "v1", None, NOON),
        ("news/streams", "v2", "fetched", NOON),
        ("dropped", "v3", "unwanted", NOON),
        ("news", "v4", "a podcast has this id", NOON),
    ],
    "archive_lines": [
        ("news", "\tvideo v1 "),
        ("news", "video v1"),
        ("news", "video"),
        ("news", "video  V1"),
        ("news", "podcast v4"),
        ("news", ""),
        ("news_streams", "video v2"),
        ("quiet", "video v9"),
        ("_old/.hidden", "video v1"),
        ("..", "video v1"),
    ],
    "media_files": [
        (f"/corpus/downloads/{path}", NOON, path.encode() * copies)
        for copies, path in enumerate(
            [
                "news/v1__Talk__two.wav",
                "_old/.hidden/v1___Talk.wav",
                "news/_x__a.wav b.wav",
                "news/v4__tŷ 100% [1] {2} #3+%20:*.wav",
                "news/__no id.wav",
                "a__b/no separator.wav",
                "news/v7__upper.WAV",
                "news/v8__partial.wav.part",
                "folder.wav/😀__z.wav",
                "news/\uffff__y.wav",
            ]
        )
    ],
    "audio_files": [
        make_recording(1),
        make_recording(2, source_channel=None, source_name='tab\t"quote"'),
        make_recording(3, source_id="v1", date_added=NOON - 9000 * HOUR),
        make_recording(4, source_type="podcast", source_name="", source_url=None),
        make_recording(2**40, source_channel="quiet"),
    ],
    "clips": [
        clip(1, 0.0, 2.0, clip_id="jingle.wav"),
        clip(1, 0.0, 2.0, clip_id="jingle.wav"),
        clip(3, 0.0, 2.0, clip_id="jingle.wav", duration=None, transcript=None),
        clip(2, 9.0, 12.0, clip_id="jingle.wav", transcript="other", confidence=0.55),
        clip(99, 0.0, 2.0, clip_id="jingle.wav"),
        clip(99, 2.0, 3.0, clip_id="1-2.0.wav"),
        clip(1, 2.0, 4.0, confidence=0.5),
        clip(1, 3.0, 3.5, confidence=0.501, model_name="Lab/ASR-Base", transcript=None),
        clip(1, 7.0, 5.0, language_probability=0.9999999),
        clip(1, 8.0, 8.0, language_isreliable=False, transcript=" \u00a0\t"),
        clip(1, 20.0, 1e9, language="en", transcript=""),
        clip(1, 40.0, 55.0, language="en", transcript="a\t'b'\n"),
        clip(1, 60.0, 61.0, language=None, language_isreliable=None, confidence=None),
        clip(1, 70.0, 71.0, language="CY"),
        clip(4, 0.0, 1.0, model_name="lab/asr_base"),
        clip(4, 0.0, 1.0, model_name="lab/aſr-base"),
        clip(4, 0.0, 1.0, model_name=""),
        *(
            clip(2, 100.0 + 3 * n, 102.0 + 3 * n, transcript=text)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        clip(1, 0.0, 1.0, model_name=LARGE, transcript=None),
        clip(1, 0.0, 1.0, model_name=LARGE),
        clip(1, 1.0, 2.0, model_name=LARGE, transcript="a tie"),
        clip(1, 6.0, 4.0, model_name=LARGE),
        clip(1, 30.0, 45.0, model_name=LARGE),
        clip(1, 50.0, 5000.0, model_name=LARGE, transcript=None),
        clip(2, 101.0, 1e12, model_name=LARGE),
        clip(3, 5.0, 5.0, model_name=LARGE),
    ],
    "manifest_lines": [
        *(
            ("/corpus/_odd [1] 100%+ŵ/a.tsv.tsv", line_no, line)
            for line_no, line in enumerate(_MANIFEST_LINES, 1)
        ),
        ("/corpus/header only.tsv", 1, MANIFEST_HEADER),
        ("/corpus/no header.tsv", 5, make_manifest_line(source_url="ends in\r")),
        ("/corpus/no header.tsv", 6, "\t" * 13),
        ("/corpus/blank.tsv", 1, ""),
    ],
    "emissions": [
        (1, 0, 0, 140, one_hot_logits("a", "a", "[PAD]", "a", "|", "b", "b")),
        (1, 0, 0, 140, one_hot_logits("a", "a", "[PAD]", "a", "|", "b", "b")),
        (1, 1, 500, 640, one_hot_logits("|", "[UNK]", "|", "[PAD]", "|", "tie", "|")),
        (2, 0, 0, 40, one_hot_logits("[PAD]", "[PAD]")),
        (3, 0, 0, 40, []),
        (4, 0, 0, 40, None),
    ],
    "decoder_beams": [
        decoded(
            1,
            [beam("ab  c?", -10.0), beam("ab cd", -9.0), beam("ab cd", -8.0)],
            start_ms=570,
        ),
        decoded(
            1,
            [beam("ab  c?", -10.0), beam("ab cd", -9.0), beam("ab cd", -8.0)],
            start_ms=570,
        ),
        decoded(
            2,
            [beam(" a", -5000.0), beam("a ", -5000.0)],
            decoded_at=NOON - timedelta(microseconds=1),
        ),
        decoded(3, [beam("", 1.0), beam("  ", 2000.0)]),
        decoded(4, [beam("ab " * 31)], decoded_at=NOON - 9000 * HOUR),
        decoded(
            5, [beam("a b c d", steps=[0, 1, 750, 751, 752, 753, 1999])], n_steps=2000
        ),
        decoded(6, []),
        decoded(7, None, decoded_at=NOON + HOUR),
    ],
    "model_tokens": [
        (index, token, hz)
        for index, (token, hz) in reversed(list(enumerate(PITCHES.items())))
    ],
    "lm_ngrams": [
        ("<s>", 1, -99.0, -0.3),
        ("<unk>", 1, -7.0, None),
        ("ab", 1, -1.0, -0.2),
        ("cd", 1, -1.5, None),
        ("<s> ab", 2, -0.4, -0.1),
        ("ab ab", 2, -0.9, -0.25),
        ("<unk> cd", 2, -0.7, None),
        ("<s> ab cd", 3, -0.05, None),
    ],
}
