"""Small test tables in which nearly every row is an edge case. All data, including malformed lines, is synthetic."""

import json
from math import inf, nan

from skyledger.schemas import SOURCE_COLUMNS
from tests.support import make_export_line_rows, make_file_line_rows

ARCSEC = 1 / 3600
DESIGNATIONS = [f"J0040{second:02}.00+100000.0" for second in range(10)]
STAR_PHOTOMETRY = {
    "w1mpro": 8.0,
    "w1sigmpro": 0.03,
    "w2mpro": 7.9,
    "w2sigmpro": 0.02,
    "w3mpro": 7.5,
    "w3sigmpro": 0.02,
    "w4mpro": 6.0,
    "w4sigmpro": 0.04,
    "j_m_2mass": 8.8,
    "j_msig_2mass": 0.02,
    "h_m_2mass": 8.4,
    "h_msig_2mass": 0.02,
    "k_m_2mass": 8.2,
    "k_msig_2mass": 0.02,
}
CLEAN_QUALITY_FIELDS = {
    "w1snr": 10.0,
    "w4snr": 10.0,
    "w4rchi2": 1.0,
    "w4nm": 6,
    "na": 0,
    "nb": 1,
    "n_2mass": 1,
    "cc_flags": "0000",
    "ext_flg": 1,
}


def make_subject_line(ddid, state="active", wise_id=None, **overrides):
    return json.dumps(
        {
            "_id": {"$oid": ddid},
            "state": state,
            "metadata": {"wise_id": wise_id},
            "location": {},
            **overrides,
        }
    )


def make_classification_line(
    doc_id, ddid, *labels, user="ann", at="2021-03-01T10:00:00Z", **overrides
):
    return json.dumps(
        {
            "_id": {"$oid": doc_id},
            "created_at": at,
            "user_name": user,
            "subject_ids": [{"$oid": ddid}],
            "annotations": [{"classified_as": label} for label in labels],
            **overrides,
        }
    )


SOURCE_FILES = {
    "sources_a.txt": [
        ",".join(SOURCE_COLUMNS) + "\r",
        f"{DESIGNATIONS[0]},10,10,119,-52" + ",1.5" * 14 + "\r",
        '"J,with comma"," 1.00000005 ",-1.00000005,1e-400,+.5' + ",0.00390625" * 14,
        '"J""quoted""",5.,nan,NaN,masked' + ",--" * 13 + ",\\N",
        "  \t\r",
        "Jshort,1,2",
        "Jlong,1,2,3,4" + ",1" * 15,
        'Jbroken,"1,2,3,4' + ",1" * 14,
        'Jstray"quote,1,2,3,4' + ",1" * 14,
        "Joverflow,10000,2,3,4" + ",1" * 14,
        "Jrounds_over,9999.99999995,2,3,4" + ",1" * 14,
        "Jhuge,1,2,3,4,1e999" + ",1" * 13,
        "Jlarge,1,2,3,4,1e300" + ",1" * 13,
        "Jsuffix,1,2,3,4,1d" + ",1" * 13,
        "Jinfinite,1,2,3,4,1,Infinity" + ",1" * 12,
        "Jcapital,1,2,3,4,Masked" + ",1" * 13,
        "nan,1,2,3,4" + ",1" * 14,
        "J" + "x" * 20 + ",1,2,3,4" + ",1" * 14,
        "J" + "é" * 19 + ",1,2,3,4" + ",1" * 14,
        ",".join(SOURCE_COLUMNS),
    ],
    "sources_b.txt": [
        ' w4mpro ,"designation",dec,ra',
        "x,Jtwo_faults,y,1",
        f"2,{DESIGNATIONS[0]},1,1",
        "3,Jshort,0,359.9999",
        "4,Jshort,0,0",
        f"5,{DESIGNATIONS[1]},1,1",
    ],
    "sources_c.txt": ["designation,ra,ra", "Jrepeated_column,1,1"],
    "sources_d.txt": ["designation,declination", "Junknown_column,1"],
    "sources_e.txt": ["ra,dec", "1,2"],
    "sources_f.txt": ["designation"],
}

LIST_FILES = {
    "remove_a.txt": [
        " \\RowsRetrieved =  3 \r",
        "\\RowsRetrieved = 9",
        "\\ J2000",
        "|         designation|",
        "|                char|",
        "|                    |",
        "|                null|",
        f"  {DESIGNATIONS[1]} ",
        f"\t{DESIGNATIONS[2]}\r",
        f"  {DESIGNATIONS[2]} ",
        DESIGNATIONS[3].lower(),
        "",
    ],
    "remove_b.txt": ["\\RowsRetrieved = many", DESIGNATIONS[2], "Jcut"],
    "remove_empty.txt": ["\\RowsRetrieved = 0"],
    "removed.txt": [DESIGNATIONS[0]],
    "watch_a.txt": [DESIGNATIONS[0], DESIGNATIONS[0], DESIGNATIONS[2], "Junknown"],
    "extract_a.txt": [
        "too early",
        "|  a|    b|note|",
        "\\ between",
        "|int|double|char|",
        "|   |  deg|    |",
        "| -9| null|   -|",
        "  -9   1.5 a|b ",
        "  *** 1e999    -",
        "   7",
        "| late bars |",
        "   ",
    ],
    "extract_short_header.txt": ["|a|", "|int|", "|m|", " 1"],
}

SUBJECT_LINES = [
    make_subject_line(
        "s1",
        wise_id=DESIGNATIONS[0],
        updated_at="2021-03-02T00:00:00Z",
        location={"2massj": ' http://x/j?a=1&b=<"> '},
    ),
    make_subject_line("s1", "paused", "Jshort", updated_at="2021-03-01T00:00:00Z"),
    make_subject_line(
        "s1", "complete", DESIGNATIONS[0], updated_at="2021-02-30T00:00:00Z"
    ),
    make_subject_line("s2", None, updated_at="2021-03-02T00:00:00Z"),
    make_subject_line(
        "s2", {"b": 1, "a": [2.5]}, 17, updated_at="2021-03-02T00:00:00Z"
    ),
    make_subject_line("s3", True, updated_at="2021-03-02 00:00:00"),
    make_subject_line("s4", wise_id=DESIGNATIONS[4]),
    make_subject_line("d" * 25, "s" * 21),
    make_subject_line("long url", location={"2massk": "u" * 101}),
    make_subject_line("wide letters", "𝒳" * 20),
    make_subject_line(12345),
    make_subject_line("no objects", metadata=None),
    make_subject_line("list for object", location=[]),
    '{"_id":"s5","state":"active","metadata":{},"location":{}}',
    '{"_id":{"$oid":"s6"},"State":"active","metadata":{},"location":{}}',
    ' { "location" : {}, "metadata" : {}, "st\\u0061te" : "\\u00e9\\/", "_id" : { "$oid" : "s7" } }\r',
    make_subject_line("trailing text") + " and more",
    make_subject_line("two") + "," + make_subject_line("documents"),
    make_subject_line("cut")[:-1],
    f"[{make_subject_line('in an array')}]",
    make_subject_line("single quotes").replace('"', "'"),
    "null",
    "",
]

CLASSIFICATION_LINES = [
    make_classification_line("c1", "s1", "x" * 21),
    make_classification_line("c1", "s1", None, "good", "good"),
    make_classification_line("c1", "s1", "empty", at="2021-03-01T08:00:00Z"),
    make_classification_line(
        "c2",
        "s1",
        3,
        {"b": 1, "a": 2},
        False,
        2.5,
        user="Ann",
        at="2021-03-01T10:59:59Z",
    ),
    make_classification_line("c3", "s2", "", user=None, at="2021-03-01T11:00:00Z"),
    make_classification_line("c4", "s2", at="2021-03-01T11:00:00Z"),
    make_classification_line("c5", "s4", "良い", at="2021-03-01T10:30:00Z"),
    make_classification_line("c6", "s4", "good", at="2021-03-01T11:30:01Z"),
    make_classification_line("c7", "s4", "good", user=7, at="2021-03-01T24:00:00Z"),
    make_classification_line(8, "s4", "good", user="bo"),
    make_classification_line(
        "c9", "s4", "good", subject_ids=[{"$oid": "s1"}, "junk", {"$oid": "s2"}]
    ),
    make_classification_line(
        "c10",
        "s4",
        annotations=[{"viewer": {"classified_as": "nested"}}, {"classified_as": "own"}],
    ),
    make_classification_line(
        "c11", "s4", annotations=[{"classified_as": "good"}, "junk"]
    ),
    make_classification_line("c12", "s4", annotations=[None]),
    make_classification_line("c13", "s4", annotations={"classified_as": "good"}),
    make_classification_line("c14", "s4", "good", subject_ids=[]),
    make_classification_line("c15", 4, "good"),
    make_classification_line("c16", "d" * 25, "good"),
    '{"annotations":[1],"subject_ids":[{"$oid":"s4"}]}',
    *(
        make_classification_line(
            f"v{n}", "busy", ["good", "empty"][n % 2], user=f"user {n % 12}"
        )
        for n in range(30)
    ),
    "export paused",
]

_POSITIONS = [
    (10, 10),
    (359.9999, 0),
    (0, 89.9999),
    (360, -90),
    (20, 20),
    (20, 20),
    (400, 10),
    (None, 10),
    (10.0002, 10),
]

TABLES = {
    "source_lines": make_file_line_rows(SOURCE_FILES),
    "list_lines": make_file_line_rows(LIST_FILES),
    "subject_lines": make_export_line_rows(SUBJECT_LINES),
    "classification_lines": make_export_line_rows(CLASSIFICATION_LINES),
    "sed": [
        *(
            {
                "id": 10 * (n + 1),
                "designation": DESIGNATIONS[n],
                "ra": ra,
                "dec": dec,
                "glon": 119,
                "glat": glat,
                **STAR_PHOTOMETRY,
            }
            for n, ((ra, dec), glat) in enumerate(
                zip(_POSITIONS, [-52, 90, -90, 20, 20.0000001, 0, 91, None, -5])
            )
        ),
        {"id": 4, "designation": DESIGNATIONS[1], "glat": 44},
        {
            "id": 5,
            "designation": "J000000.00-003000.0",
            "ra": 0,
            "dec": -0.5,
            "w1mpro": nan,
            "w4mpro": inf,
            "k_m_2mass": 50.0,
        },
        {
            "id": 6,
            "designation": "J240000.00+000000.0 ",
            "ra": 30,
            "dec": 30,
            **STAR_PHOTOMETRY,
            "w1sigmpro": 0.0,
            "w4sigmpro": 0.0,
        },
    ],
    "subjects": [
        {
            "id": 1,
            "ddid": "s1",
            "wise_id": DESIGNATIONS[0],
            "state": "active",
            "im_2massj": ' http://x/?a=1&b="<" \t',
            "im_2massk": "HTTP://x",
        },
        {
            "id": 2,
            "ddid": "s1",
            "wise_id": DESIGNATIONS[0],
            "state": "complete",
            "im_2massj": "u" * 101,
        },
        {"id": 3, "ddid": "s0", "wise_id": DESIGNATIONS[0], "state": "paused"},
        {"id": 4, "ddid": "s2", "wise_id": DESIGNATIONS[0]},
        {"id": 5, "ddid": "s2", "wise_id": DESIGNATIONS[1], "state": "active"},
        {"id": 6, "ddid": "s2", "wise_id": DESIGNATIONS[1]},
        {"id": 7, "ddid": "s2", "wise_id": DESIGNATIONS[1]},
        {"id": 8, "ddid": "s0", "wise_id": DESIGNATIONS[2]},
        {"id": 9, "wise_id": DESIGNATIONS[3]},
        {"id": 10, "ddid": "s4", "wise_id": DESIGNATIONS[4], "state": "active"},
        {"id": 11, "ddid": "S1 ", "wise_id": DESIGNATIONS[5].lower() + " "},
        {"id": 12, "ddid": "s1", "wise_id": "J240000.00+000000.0 "},
        {"id": 13, "ddid": "s1", "wise_id": ""},
        {"id": 14, "ddid": "s2", "wise_id": ""},
        {"id": 15, "ddid": "s9", "wise_id": " j000000.10-003001.0\t"},
        {"id": 16, "ddid": "s9"},
    ],
    "classifications": [
        {"id": n + 1, "ddid": ddid, "classified_as": label}
        for n, (ddid, label) in enumerate(
            [
                *[("s1", "good")] * 7,
                ("s1", ""),
                ("s1", None),
                ("s2", "Good "),
                ("s2", "a;b"),
                ("s2", "é"),
                ("s2", "good"),
                ("s0", None),
                (None, "good"),
                ("unknown", "http://label"),
                ("", "good"),
            ]
        )
    ],
    "urat": [
        {"id": 3, "file_id": 10, "pmra": 1.0, "vmag": 9.0},
        {"id": 2, "file_id": 10, "pmra": nan},
        {"id": 4, "file_id": 10, "pmra": nan},
        {"id": 5, "file_id": 30},
        {"id": 6, "file_id": 999},
        {"id": 7, "file_id": 999},
        {"id": 8},
    ],
    "catalog_entries": [
        {
            "cat_id": 1,
            "cat_name": "hip",
            "raj2000": 0.0001,
            "dej2000": 0.0,
            "plx": 10.0,
            "pmra": 3.0,
            "pmde": 4.0,
            "hpmag": 9.00000005,
        },
        {
            "cat_id": 2,
            "cat_name": "hip",
            "raj2000": 180.0,
            "dej2000": 89.9999,
            "plx": -1.0,
        },
        {"cat_id": 4, "cat_name": "ais", "raj2000": 7.0, "dej2000": -90.0, "fuv": 1.0},
        {
            "cat_id": 3,
            "cat_name": "ais",
            "raj2000": 77.0,
            "dej2000": -90.0,
            "fuv": inf,
            "nuv": nan,
        },
        {
            "cat_id": 5,
            "cat_name": "urat",
            "raj2000": 10.0,
            "dej2000": 10 + 0.99 * ARCSEC,
            "vmag": 9.123456789,
        },
        {
            "cat_id": 6,
            "cat_name": "iphas",
            "raj2000": 10.0,
            "dej2000": 10 + 1.01 * ARCSEC,
            "r": 1.0,
        },
        {
            "cat_id": 8,
            "cat_name": "urat",
            "raj2000": 20.0,
            "dej2000": 20.0,
            "pmra": 30.0,
            "pmde": 0.0,
            "e_pm": 1.0,
        },
        {
            "cat_id": 7,
            "cat_name": "urat",
            "raj2000": 20.0,
            "dej2000": 20.0,
            "pmra": 31.0,
            "pmde": 0.0,
            "e_pm": 1.0,
        },
        {
            "cat_id": 9,
            "cat_name": "urat",
            "raj2000": 20.0,
            "dej2000": 20.01,
            "pmra": 35.0,
            "pmde": 0.0,
            "e_pm": 1.0,
        },
        {
            "cat_id": 10,
            "cat_name": "urat",
            "raj2000": 30.0,
            "dej2000": 30 - 21 * ARCSEC,
            "pmra": 10.0,
            "pmde": 2000.0,
        },
        {"cat_id": 11, "cat_name": "other", "raj2000": 10.0, "dej2000": 10.0},
        {"cat_id": 12, "cat_name": "nowhere", "raj2000": nan, "dej2000": 10.0},
        {"cat_id": 13, "cat_name": "hip", "raj2000": 370.0, "dej2000": 10.0},
    ],
    "cone_requests": [
        {
            "request_id": n,
            "cat_name": catalog,
            "ra": ra,
            "dec": 20.0,
            "radius_arcsec": radius,
        }
        for n, (catalog, ra, radius) in enumerate(
            [
                ("urat", 20.0, 0.0),
                ("urat", 20.0, 40.0),
                ("urat", 200.0, 1e9),
                ("hip", 20.0, 300000.0),
                ("URAT", 20.0, 5.0),
                (None, 20.0, 5.0),
                ("urat", nan, 5.0),
                ("urat", 20.0, -1.0),
                ("urat", 20.0, inf),
                ("urat", 20.0, None),
            ]
        )
    ],
    "survey": [
        {
            "designation": DESIGNATIONS[0],
            "ra": 10,
            "dec": 10,
            "glon": 119,
            "glat": -52,
            **STAR_PHOTOMETRY,
            **CLEAN_QUALITY_FIELDS,
        },
        {
            "designation": DESIGNATIONS[1],
            "ra": 0.0005,
            "dec": 0,
            "glon": 360,
            "glat": 90,
            **STAR_PHOTOMETRY,
            "w2mpro": nan,
        },
        {
            "designation": "Jacross",
            "ra": 359.9995,
            "dec": 0,
            "glon": 0,
            "glat": -90,
            "w4mpro": 51.0,
        },
        {
            "designation": "Jnowhere",
            "dec": 0,
            **STAR_PHOTOMETRY,
            **CLEAN_QUALITY_FIELDS,
        },
        *(
            {
                "designation": f"Jcut{n:02}",
                "ra": 10,
                "dec": 10 + (n + 1) ** 1.1 / 1000,
                "glon": 5,
                "glat": 20,
                **STAR_PHOTOMETRY,
                **CLEAN_QUALITY_FIELDS,
                **overrides,
            }
            for n, overrides in enumerate(
                [
                    {},
                    {"glat": 15},
                    {"w1mpro": 3.5, "w4mpro": 1.0},
                    {"w1mpro": nan},
                    {"w1mpro": inf},
                    {"w4mpro": 7.75},
                    {"w4sigmpro": None},
                    {"w4sigmpro": 0.5},
                    {"w1snr": 9.99},
                    {"w4snr": nan},
                    {"w4rchi2": 1.3},
                    {"w4nm": 5},
                    {"na": 1},
                    {"nb": 2},
                    {"n_2mass": 0},
                    {"cc_flags": "D000"},
                    {"cc_flags": "000H"},
                    {"cc_flags": "dPOh"},
                    {"cc_flags": ""},
                    {"cc_flags": None},
                    {"xscprox": 30.0},
                    {"xscprox": 30.01},
                    {"xscprox": nan},
                    {"ext_flg": 0},
                    {"ext_flg": None},
                ]
            )
        ),
    ],
}
