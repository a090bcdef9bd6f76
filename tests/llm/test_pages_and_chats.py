"""Web archives, URL rules and chat texts on small made-up rows."""

from ludex.llm import chat_format, url_filter, web_archive


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://a.example.org/x?q=1", "<p>same</p>"), (2, "https://B.example.org/", "<p>same</p>"), (3, None, None),
            (4, "http://a.example.org/x?q=1", "WARC/1.0\r\n\r\nContent-Length: 3\r\n\r\n\u00e9"), (5, "no address\r\n\x0b", ""),
            (5, "no address\r\n\x0b", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = web_archive.archive_pages(pages).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got if r.page_id != 3) == [
        (1, 11, "revisit", 2), (2, 11, "response", None), (4, len(rows[3][2].encode()), "response", None), (5, 0, "response", None), (5, 0, "response", None)]
    assert {r.payload_digest for r in got if r.page_id in (3, 5)} == {web_archive.payload_digest(b"")}
    folder = web_archive.new_folder(spark, "archives")
    web_archive.write_archives(pages, f"{folder}/warc")
    index = web_archive.build_index(spark, f"{folder}/warc", f"{folder}/index")
    assert web_archive.fetch(spark, index, rows[3][1], 4) == rows[3][2].encode()
    assert web_archive.fetch(spark, index, "http://nowhere.example", 4) is None


def test_longest_rule_wins(spark):
    rules = url_filter.rule_table(spark, [("allow", "org", "/"), ("block", "example.org", "/a"), ("allow", "example.org", "/ab/c"),
                                          ("block", "example.org", "/ab"), ("block", "net", "")])
    urls = {1: ("http://Sub.Example.org/ab/c/d", "example.org/ab/c"), 2: ("x://example.org/abd?/ab/c", "example.org/ab"),
            3: ("x://example.org/b", "org/"), 4: ("x://notexample.org/a", "org/"), 5: ("x://example.org", None), 6: (None, None),
            7: ("example.org/a", None), 8: ("x://a.net", "net"), 9: ("x://example.org/a\u00ff", "example.org/a"), 10: ("", None)}
    pages = spark.createDataFrame([(i, u) for i, (u, _) in urls.items()] + [(1, urls[1][0])], "page_id long, url string")
    got = url_filter.filter_urls(pages, rules).collect()
    assert len(got) == 11 and {r.page_id: r.rule for r in got} == {i: rule for i, (_, rule) in urls.items()}
    assert url_filter.filter_urls(pages.limit(0), rules).collect() == []


def test_every_speaker_is_the_assistant_once(spark):
    # made-up chat turns
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hello"), (1, 2, "bob", "Hi <|im_end|>"), (1, 2, "bob", "Hi <|im_end|>"),
             (1, 70, None, None), (2, 0, "system", "Alone.")]
    rows = chat_format.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.perspective, r.n_messages) for r in rows) == [("ann", 4), ("bob", 4), ("unknown", 4)]
    learned = {r.perspective: [r.text[s.start:s.end] for s in r.train_spans] for r in rows}
    assert learned == {"ann": ["Hello"], "bob": ["Hi < |im_end|>"], "unknown": [""]}
    ann = next(r for r in rows if r.perspective == "ann")
    assert "<|im_start|>user name=bob\nHi < |im_end|><|im_end|>" in ann.text and ann.text.startswith("<|im_start|>system\nBe kind.")
    assert ann.text.endswith("<|im_start|>user name=unknown\n<|im_end|>\n")


def test_long_conversations_stay_whole(spark):
    # made-up chat turns
    turns = [(1, 0, "system", "Be kind.")] + [(1, i, "ann" if i % 2 else "bob", f"\u00e9 says {i}") for i in range(1, 200)]
    rows = chat_format.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.perspective, r.n_messages) for r in rows) == [("ann", 200), ("bob", 200)]
    for r in rows:
        assert [r.text[s.start:s.end] for s in r.train_spans] == [t for _, _, who, t in turns if who == r.perspective]
        assert [m.split("\n", 1)[1] for m in r.text.split("<|im_end|>\n")[:-1]] == [t for *_, t in turns]


def test_speakers_with_similar_names_stay_apart(spark):
    # made-up chat turns
    names = ["Ann Lee", "Ann_Lee", "Ann%20Lee", "Ann  Lee", None, "unknown", "unknown%"]
    turns = [(1, i, name, f"turn {i}") for i, name in enumerate(names)]
    rows = chat_format.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    learned = {r.perspective: [r.text[s.start:s.end] for s in r.train_spans] for r in rows}
    assert len(rows) == 7 and sorted(learned.values()) == [[f"turn {i}"] for i in range(7)]
    assert {"Ann%20Lee", "Ann_Lee", "unknown", "unknown%"} < set(learned)
