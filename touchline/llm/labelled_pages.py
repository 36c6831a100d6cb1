"""Labelled pages that the weights of the page extractor are learned from.

Made up for training: layouts as they are common on the web, with invented filler. An element with
the attribute ``data-main`` holds main text; all other text is not.
"""

PAGES = [
    """<html><head><title>A town opens its bridge</title><meta charset="utf-8"></head><body><header class="site-header"><a href="/">Daily</a>
    <nav class="menu"><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Culture</a></li></ul></nav></header>
    <article data-main><h1>A town opens its bridge</h1><p>The new bridge was opened on Monday by the mayor and many guests.</p>
    <p>It took four years to build, and it carries a road and a cycle path over the river.</p><h2>Cost</h2><p>The work cost less than planned.</p></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Ten walks</a></li><li><a href="/2">Rain ahead</a></li></ul></aside>
    <section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>I like this bridge a lot, well done to everyone.</p></div></section>
    <footer>&copy; Daily. <a href="/imprint">Imprint</a></footer></body></html>""",
    """<body><div id="top" class="header"><img src="logo.png"> My blog about boats</div><div class="nav navigation"><a href="/">Home</a> <a href="/about">About</a></div>
    <div class="content"><div class="post entry" data-main><h2>How to mend a sail</h2><p>First wash the sail in clean water and let it dry in the shade.</p>
    <ul><li>Cut a patch that is larger than the hole.</li><li>Sew around it twice.</li></ul><blockquote>Never iron a sail.</blockquote></div>
    <div class="share social"><a href="#">Tweet</a> <a href="#">Share this post</a></div><div class="related"><h4>Related posts</h4><a href="/k">Knots</a></div>
    <form class="newsletter subscribe"><label>Get our letter every week</label><input name="mail"><button>Subscribe now</button></form></div>
    <div class="ad advert banner">Buy new ropes today at half price in our store.</div><div class="footer">Written by a sailor. Terms and privacy.</div></body>""",
    """<body><div class="cookie notice banner consent"><p>We use cookies to make this site better for you.</p><button>Accept</button></div>
    <main data-main><h1>Soup with beans</h1><p>Soak the beans over night and cook them slowly for two hours.</p><table><tr><td>Beans</td><td>200 g</td></tr></table>
    <pre>oven 180</pre></main><div class="promo sponsored ads"><p>This spoon is the best spoon that you can buy this year.</p></div>
    <div class="breadcrumb breadcrumbs"><a href="/">Start</a> <a href="/soup">Soups</a></div><footer class="page-footer"><p>All recipes are free to use at home.</p></footer></body>""",
    """<body><nav><ul><li><a href="/x">Docs</a></li><li><a href="/y">Forum</a></li></ul></nav><div class="ad">Learn to code in a week with our new course.</div>
    <section class="article-body story text" data-main><h1>Release notes</h1><p>This release makes reading faster and fixes a fault in the clock.</p>
    <dl><dt>Reader</dt><dd>It opens large files now.</dd></dl></section><div class="disqus replies reader-comments"><p>Thanks, this fixed my clock at last.</p></div>
    <div class="pager pagination"><a href="/2">Next page</a></div><div role="dialog" class="popup modal overlay"><p>Join us and never miss a story again.</p></div>
    <footer>&copy; docs &middot; some last words that nobody reads.</footer></body>""",
    """<body><div class="page wrapper container" id="page"><div class="masthead header">The Weekly, since last year</div><article class="post" data-main>
    <header><h1>Three gardens</h1></header><section><h3>The first garden</h3><div><p>It lies behind the school and has an old pear tree.</p></div>
    <figure><figcaption>The pear tree in spring</figcaption></figure><h3>The second garden</h3><p>It is small, and all its beds are round.</p>
    <h4>When to go</h4><ol><li>In May for the flowers.</li><li>In September for the pears.</li></ol></section><div><div>The third is closed.</div></div></article>
    <div class="author bio"><p>Writes about plants.</p></div><div class="tags meta"><a href="/t">garden</a></div></div></body>""",
    """<body class="single"><div id="masthead"><ul class="menu"><li class="menu-item"><a href="/">Start</a></li><li class="menu-item"><a href="/w">Walks</a></li></ul></div>
    <div class="advertisement"><p>Strong boots for every weather, now in all sizes.</p></div><article class="post hentry" data-main><h1>Over the pass</h1>
    <p>The path starts at the mill and climbs through the wood for an hour.</p><ul class="list"><li>Take water with you.</li><li>Start before noon.</li></ul>
    <p>From the top you see both valleys, and on clear days the sea.</p></article><div class="adsbygoogle">Cheap rooms near the pass, book them today.</div>
    <ol class="comment-list commentlist"><li class="comment"><p>We went there in June and it was lovely, but rather steep.</p></li><li class="comment"><p>Is the inn at the top still open in winter?</p></li></ol>
    <div id="respond" class="comment-respond"><h3>Leave a reply</h3><p>Your address will not be shown to anyone.</p></div>
    <div style="display:none"><p>This text is for machines, and no visitor of the page sees it.</p></div><div id="colophon">&copy; The walkers, all rights reserved.</div></body>""",
    """<body><div><a href="/">Home</a> <a href="/n">News from the club</a> <a href="/c">Contact us</a></div><div data-main><h1>The club has a new boat</h1>
    <div>It is nine metres long and was built by the members over two winters.</div><div>Everyone may sail it after a short course with the skipper.</div></div>
    <div><a href="/o">Older news from last year</a> | <a href="/m">Become a member</a></div><div class="thread discussion responses"><ul><li>What a fine boat, see you on the water.</li></ul></div>
    <div class="outbrain taboola sponsor"><ul><li><a href="/z">One trick that every sailor should know</a></li></ul></div><div>Copyright of the club, all rights reserved.</div></body>""",
]
