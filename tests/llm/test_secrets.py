"""Tests for secret detection and redaction. All credentials are synthetic."""

from string import ascii_letters, digits

from subledger.llm.plans.queries import secret_scan
from subledger.llm.secrets import find_secrets, redact_secrets
from subledger.llm.secrets.names import folded_name, score_name
from tests.llm.brute_force import SECRET_DETECTORS, summarize_spans
from tests.llm.builders import EDGE_CASE_TEXTS, documents, rows_of, read_sample_rows

# Maps each input text to the literals that flow into a sensitive identifier.
ASSIGNMENT_CASES = {
    'db_passphrase = "Tr0ub4dor&3"': ["Tr0ub4dor&3"],
    "const clientSecret: string = `zq8!Lm2#vv`;": ["zq8!Lm2#vv"],
    '{"user": "ann", "accessKey": "Qw9-Zx81-Pl0k"}': ["Qw9-Zx81-Pl0k"],
    "env['DB_PWD'] = 'n0t-A-real-one'": ["n0t-A-real-one"],
    "smtp:\n  pass: x7Gq-2Lp9!aB\n  port: 25": ["x7Gq-2Lp9!aB"],
    "<db><password>Hu7!pq2zz</password></db>": ["Hu7!pq2zz"],
    "run --auth-token=9fK2mQ7xLp --verbose": ["9fK2mQ7xLp"],
    "connect(host='h', pwd='Zk3$ww91', retries=3)": ["Zk3$ww91"],
    'head = "k9Xq"\ntail = "2mPz7"\nboth = head + tail\napi_secret := both': [
        "k9Xq",
        "2mPz7",
    ],
    'PART=Zx81Qw9k\nexport AUTH_TOKEN="v2-${PART}"': ["Zx81Qw9k", "v2-"],
    'secret = "aB3"\nsecret += "xY9!kq"': ["aB3", "xY9!kq"],
    "$key = 'Pq7!mZ2x';\n$config = ['password' => $key];": ["Pq7!mZ2x"],
    'PGPASSWORD="Pq7!mZ2x" psql': ["Pq7!mZ2x"],
    'dbpassword = "Pq7!mZ2x"; compass = "Zk3$ww91"': ["Pq7!mZ2x"],
    '{"password":\n    "Pq7!mZ2x"}': ["Pq7!mZ2x"],
    'secret:\n  "Zk3-ww91.x": 1': [],
    'user, password = "Zk3$ww91", "Pq7!mZ2x"': ["Pq7!mZ2x"],
    'a = "Pq7!mZ2x"\n(pwd, a) = (a, "Zk3$ww91")': ["Pq7!mZ2x"],
    'connect(\n    host, password = "Pq7!mZ2x", port = 1)': ["Pq7!mZ2x"],
    f'a = "{"x" * 1030}_password"\nname: a\nvalue: "Pq7!mZ2x"': ["Pq7!mZ2x"],
    f'a = "password_{"x_" * 600}hint"\nname: a\nvalue: "Pq7!mZ2x"': [],
    'value = "Pq7!mZ2x"\nvalue = read()\npassword = value': [],
    'greeting = "Pq7!mZ2x"': [],
    'password_hint = "Pq7!mZ2x"; token_url = "https://a.test/t0ken"': [],
    'password = os.environ["PW"]\nsecret = settings.SECRET\ntoken = "${FROM_VAULT}"\npwd = "<your password>"': [],
    "It's no secret: nobody knows, and they won't pass: 3 tried.": [],
}


def test_base_spans_match_reference_patterns(spark, corpus, random, tmp_path):
    fragments = ["Token", "api_key", "APIKEY", "pa\u017f\u017fword", "toKen", "secret"]
    fragments += ["AKIA", "ABCD01", "0a1b2c3d" * 2, "é😀"]
    texts = [
        "".join(random.choices([*fragments, *"==: \"'\n."], k=30)) for _ in range(3000)
    ]
    texts += EDGE_CASE_TEXTS + [
        row["text"] for row in read_sample_rows(corpus, "documents")
    ]
    documents(spark, texts, secrets="old").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = rows_of(secret_scan(spark, str(tmp_path)))
    assert [tuple(row.values())[1:5] for row in rows] == [
        summarize_spans(text, SECRET_DETECTORS, by_start=True) for text in texts
    ]
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in SECRET_DETECTORS)


def test_detects_literals_that_flow_into_sensitive_names(spark):
    rows = rows_of(find_secrets(documents(spark, list(ASSIGNMENT_CASES))))
    literals = {
        row["text"]: [
            row["text"][span["start"] : span["end"]]
            for span in row["secrets"]
            if span["kind"] == "literal"
        ]
        for row in rows
    }
    assert literals == ASSIGNMENT_CASES


def test_handles_adversarial_texts_and_duplicate_rows(spark):
    exponential_concat = 'a = "Pq7!mZ2x"\n' + "a = a + a\n" * 20_000 + "pwd = a"
    texts = [
        exponential_concat,
        exponential_concat,
        "a=" * 200_000,
        'a = "\\' * 50_000,
        "z" * 10**6 + " x=",
        "<a>" * 100_000 + "</",
    ]
    rows = rows_of(find_secrets(documents(spark, texts, [1, 1, 2, 3, 4, None])))
    assert [
        [(span["start"], span["name"]) for span in row["secrets"]] for row in rows
    ] == [[(5, "pwd")]] * 2 + [[]] * 4


def test_detects_key_value_pairs_without_assignment_operator_or_nested_in_values(spark):
    # Synthetic test credential.
    secret = "k9!Vr2qLx7"
    positive_cases = [
        'db.setPassword("{}");',
        'a = "{}"; client.withApiKey(a)',
        'props.setProperty("db.password", "{}")',
        "define('DB_PASSWORD',\n  '{}');",
        'value = os.getenv("SERVICE_TOKEN", "{}")',
        '#define API_KEY "{}"',
        "ENV DB_PASSWORD {}",
        "mysql --verbose --password {} --user ann",
        '<add key="SigningKey" value="{}"/>',
        "<property><name>store.secret</name>\n<value>{}</value></property>",
        "env:\n- name: DB_PASSWORD\n  value: {}\n- name: REGION\n  value: north-7x!Q",
        '[{{"name": "auth_token", "value": "{}"}}]',
        "private_key: |-\n  {}\nuser: ann",
        'connection = "Server=db7;Pwd={};Timeout=30"',
        "see postgres://ann:{}@db.example.com/shop",
        'a = "{}"\nurl = f"postgres://ann:{{a}}@db.example.com"',
    ]
    negative_cases = [
        'db.setPasswordHint("{}")',
        'checkPassword("{}")',
        'fields = ("password", "{}")',
        "run --password --label {}",
        "name: password\nkind: text\nvalue: {}",
        "https://example.com:8080/{}@2x",
    ]
    rows = rows_of(
        find_secrets(
            documents(
                spark, [text.format(secret) for text in positive_cases + negative_cases]
            )
        )
    )
    literals = [
        [
            row["text"][span["start"] : span["end"]]
            for span in row["secrets"]
            if span["kind"] == "literal"
        ]
        for row in rows
    ]
    assert dict(zip(positive_cases + negative_cases, literals)) == dict.fromkeys(
        positive_cases, [secret]
    ) | dict.fromkeys(negative_cases, [])


def test_ignores_long_runs_of_incomplete_key_value_pairs(spark):
    fragments = ["--a", "set(", "://a:", "setA", "ENV ", "a: |\n ", "a-"]
    adversarial_texts = [
        f"{prefix}{fragment * 50_000}("
        for fragment in fragments
        for prefix in ("", "x = ")
    ]
    assert not any(
        row["secrets"]
        for row in rows_of(find_secrets(documents(spark, adversarial_texts)))
    )


def test_long_values_are_scored_without_truncation(spark, random):
    # Synthetic test credential.
    padding = "A" * 1024
    key = "".join(random.choices(ascii_letters + digits, k=2000))
    expected = {
        f'pwd = "{padding}{key}"': [padding + key],
        f'a = "{padding}"\nb = "{key}"\npwd = a + b + a': [padding, key],
        f'pwd = "{padding * 3}"': [],
        f'pwd = "<{key}>"': [],
        f'pwd = "{key}change" + "me{key}"': [],
    }
    rows = rows_of(find_secrets(documents(spark, list(expected))))
    literals = [
        [
            row["text"][span["start"] : span["end"]]
            for span in row["secrets"]
            if span["kind"] == "literal"
        ]
        for row in rows
    ]
    assert literals == list(expected.values())


def test_folded_name_preserves_score_and_bounds_length(random):
    fragments = [
        "pass",
        "word",
        "Api",
        "KEY",
        "auth",
        "token",
        "hint",
        "_",
        "x" * 90,
        "X" * 90,
        "." * 90,
        "ab_" * 40,
    ]
    for _ in range(2000):
        parts = [
            "".join(random.choices(fragments, [1] * 7 + [4] * 5, k=random.randrange(9)))
            for _ in range(3)
        ]
        assert score_name("".join(map(folded_name, parts))) == score_name(
            "".join(parts)
        )
        assert len(folded_name("".join(parts))) < 500


def test_redaction_removes_all_secrets(spark):
    texts = [*ASSIGNMENT_CASES, f'so token = "{"0a" * 20}" and AKIA{"Z" * 16}.', None]
    redacted_df = redact_secrets(documents(spark, texts))
    assert [row["text"] for row in rows_of(redacted_df)[-2:]] == [
        'so <SECRET>" and <SECRET>.',
        "",
    ]
    assert not any(row["secrets"] for row in rows_of(find_secrets(redacted_df)))
