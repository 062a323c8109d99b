"""Pages that are labelled for the training of main text extraction.

They are made up: layouts as web sites use them, filled with placeholder text.
``data-main`` tells whether an element belongs to the main text; elements
without the mark are labelled as the element around them.
"""

_P = "<p>The river rose again in the night, and the people of the town carried sand to the bridge.</p>"
_LINKS = "<ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li><li><a href=/c>Contact</a></li></ul>"
_COMMENT = "<div class='comment'><p>Thanks for this, I had no idea about the bridge!</p></div>"
_FORM = "<form class='newsletter signup'><label>Your mail address</label><input name=mail><button>Subscribe</button></form>"

_ANCHORS = "<a href=/a>Home</a> <a href=/b>News</a> <a href=/c>Contact</a>"
_LONG_LINK = "<a href=/x>the report of the harbour master on the winter and the boats that were lost in it</a>"

LABELLED_PAGES = [
    f"""<body data-main=no><header class='site-header'><p>The Daily Page</p></header><nav>{_LINKS}</nav>
    <article data-main=yes><h1>High water</h1>{_P}{_P}<h2>The night</h2>{_P}<blockquote>{_P}</blockquote>{_P}</article>
    <aside class='sidebar'><h3>Most read</h3>{_LINKS}</aside><footer><p>Copyright, all rights reserved.</p></footer>""",
    f"""<body data-main=no><div id='cookie-notice' class='cookie banner'><p>We use cookies to improve this page.</p></div>
    <div class='menu navigation'>{_LINKS}</div><div id='content' class='post-content' data-main=yes><h1>Bread</h1>{_P}{_P}
    <ul><li>One pound of flour</li><li>A pinch of salt</li></ul>{_P}<div class='ad advert' data-main=no><p>Buy our oven
    today!</p></div>{_P}</div><div id='comments' class='comments'><h3>Comments</h3>{_COMMENT}{_COMMENT}</div>
    <div class='footer'><p>Imprint and privacy</p>{_LINKS}</div>""",
    f"""<body data-main=no><div class='header'><p>Notes from the coast</p></div><main data-main=yes><section><h1>Boats</h1>{_P}
    {_P}<figure><img src=b><figcaption>A boat at low tide</figcaption></figure>{_P}<pre>low tide: 5:40</pre></section>
    <aside class='related' data-main=no><h4>Related stories</h4>{_LINKS}</aside><section>{_P}{_P}</section>
    <section class='comments discussion' data-main=no><h2>Reader comments</h2>{_COMMENT}</section></main>
    <div class='ads sponsored promo'><p>Advertisement: cheap flights to the coast.</p></div><footer>{_LINKS}</footer>""",
    f"""<body data-main=no><div class='ad'><p>Sale ends on Sunday.</p></div><article class='entry article' data-main=yes>
    <header><h1>Apples</h1></header>{_P}{_P}<table><tr><td>Early</td><td>August</td></tr></table>{_P}<div>{_P}{_P}</div>
    <div class='share social' data-main=no>{_LINKS}</div><div data-main=no>{_FORM}</div><ol class='comment-list'
    data-main=no><li class='comment'>{_P}</li></ol><footer class='tags' data-main=no><p>Filed under garden</p></footer>
    </article><div class='sidebar widget'><h3>About</h3><p>A small blog on gardens.</p></div><footer><p>Theme by us</p></footer>""",
    f"""<body data-main=no><div class='notice alert'>This site needs scripts.</div><div class='breadcrumb'>{_LINKS}</div>
    <div class='main text body' role='main' data-main=yes><h1>Stone walls</h1><p>Dry walls stand for a long time.</p>
    {_P}{_P}<dl><dt>Cope</dt><dd>The row of stones on top</dd></dl></div><div class='popup modal subscribe'>{_FORM}</div>
    <div role='complementary'><p>Follow us</p>{_LINKS}</div><div role='contentinfo' id='footer'><p>Legal notice</p></div>""",
    f"""<body data-main=no><nav>{_LINKS}</nav><div class='ad'>Fresh fish, every day.</div><article data-main=yes>
    <h1>Short note</h1><p>It rained.</p></article><footer>Copyright of the page. Some words on the house.</footer>""",
    f"""<body data-main=no><div id='nav'>{_LINKS}</div><div><div data-main=yes><h2>Plain page</h2>{_P}{_P}{_P}</div></div>
    <form class='search'><label>Search</label><input name=q></form><div class='disclaimer'><p>No liability.</p></div>""",
    f"""<body data-main=no><nav>{_LINKS}</nav><article data-main=yes><h1>Packing</h1>{_P}<ul><li>A warm coat</li><li>Two maps
    </li><li>Tea</li></ul><ol><li>Fold the coat.</li><li>Roll the maps.</li></ol>{_P}<section class='comments' data-main=no>
    <h2>Comments</h2><p>I never take tea.</p><p>Good list!</p></section></article><footer><p>All rights reserved</p></footer>""",
    f"""<body data-main=no><header><h1>The paper</h1>{_LINKS}</header><article data-main=yes><h2>Fog</h2>{_P}<ul><li>No ferries</li>
    <li>No planes</li></ul><section id='comments' data-main=no><h3>Comments</h3><div class='comment'><p>Still foggy here.</p>
    </div></section></article><aside><p>See also: rain</p></aside><footer><p>Printed in town</p></footer>""",
    f"""<p data-main=yes>The letter came on a Monday.</p>{_P.replace("<p>", "<p data-main=yes>")}""",
    f"""<body data-main=yes><h1>Lamp oil</h1>{_P}<p>A can lasts a winter.</p>{_P}""",
    f"""<body data-main=yes><h1>Nets</h1><p>Mend them early.</p><p>Dry them well.</p><div class='footer' data-main=no>Imprint</div>""",
    f"""<body data-main=yes><div class='top' data-main=no>{_ANCHORS}</div><h1>Tar</h1>{_P}{_P}<p>It smells.</p>
    <div class='bottom' data-main=no>Copyright</div>""",
    f"""<body data-main=no><table><tr><td>{_ANCHORS}</td><td data-main=yes><h1>Oars</h1>{_P}{_P}</td></tr></table>""",
    f"""<body data-main=no><table><tr><td>{_LINKS}</td><td data-main=yes><h2>Rope</h2>{_P}<p>{_LONG_LINK}</p>{_P}</td><td>{_ANCHORS}</td>
    </tr></table>""",
    f"""<body data-main=no><nav>{_LINKS}</nav><article data-main=yes><h1>Sails</h1>{_P}<p>See {_LONG_LINK}.</p>{_P}<p>{_LONG_LINK}</p>
    <div class='sponsor box partner' data-main=no><p>Boats for sale, this week only.</p></div>{_P}<div class='responses replies reactions'
    data-main=no><p>Well said!</p><p>I sail too.</p></div></article><footer><p>Printed in town</p></footer>""",
    f"""<body data-main=no><div class='post' data-main=yes><h1>Anchors</h1>{_P}<div class='sponsor' data-main=no><p>Our partner sells chains.
    </p></div>{_P}<p>More: {_LONG_LINK}</p></div><div class='responses'><h3>Responses</h3><p>Thanks!</p></div>""",
    f"""<body data-main=yes><div class='bar' data-main=no>{_ANCHORS}</div><div class='search' data-main=no>{_FORM}</div><h1>Pitch</h1>
    {_P}<p>Heat it slowly.</p>{_P}{_P}<div class='strip' data-main=no>{_LINKS}</div><div class='end' data-main=no>All rights reserved</div>""",
    f"""<body data-main=yes><div class='head' data-main=no>{_ANCHORS}</div><h2>Ballast</h2>{_P}{_P}<p>Stones will do.</p>{_P}{_P}
    <div class='foot' data-main=no>Imprint</div>""",
]
