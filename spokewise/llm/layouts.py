"""Made-up pages of many layouts without article tags; `data-main` marks the blocks of the article."""

LAYOUTS = (
    """<div class="top-bar"><a href="/">Start</a> <a href="/s">Search</a></div><div class="entry-content"><h1 data-main>A
    garden in May</h1><p data-main>The beans are up, and the peas have begun to climb. We water them each evening.</p>
    <p data-main>Slugs are the main trouble this year.</p><p data-main>Next week we plant the beets, if it is warm enough
    at night.</p></div><div class="share"><a href="/f">Share</a></div><div class="copyright"><p>Garden Press 2020</p></div>""",
    """<table><tr><td><a href="/1">Index</a></td><td><a href="/2">Links</a></td></tr></table><table><tr><td><h2 data-main>How
    tides work</h2><p data-main>The moon pulls at the sea. As the earth turns, the water rises and falls twice a day.</p>
    <p data-main>The sun pulls too, but less. When both pull together, the tide is high.</p></td></tr></table><center>
    <a href="/m">Mail the author</a></center>""",
    """<ul class="breadcrumb"><li><a href="/d">Docs</a></li><li><a href="/d/i">Setup</a></li></ul><div class="markdown">
    <h1 data-main>Install the tool</h1><p data-main>Unpack the archive and run the installer. It asks for a folder.</p>
    <pre data-main>tool --install /opt/tool</pre><p data-main>Then open a new shell, so that the path is read again. The
    tool is ready now.</p></div><div class="pager"><a href="/n">Next page</a></div><div class="toc"><a href="#a">Top</a></div>""",
    """<div><a href="/">Accueil</a></div><div><a href="/c">Contact</a></div><div><h1 data-main>Le vieux port</h1><p data-main>
    Le port dort encore. Les bateaux rentrent vers six heures, et les mouettes les suivent.</p><p data-main>On vend le
    poisson sur le quai, comme autrefois. Tout est parti avant midi.</p></div><div><a href="/l">Mentions</a></div>""",
    """<div class="masthead"><a href="/">The Courier</a></div><div class="story-body"><h1 data-main>Council votes on trams</h1>
    <p data-main>The council voted for two new tram lines on Tuesday. Work is to begin in spring, the mayor said.</p>
    <p data-main>Some shops fear for their trade. They want the street to stay open while the rails are laid.</p></div>
    <div class="promo"><a href="/x">Ten best cafes</a></div><div class="promo"><a href="/y">Win a trip</a></div>""",
    """<div class="menue"><a href="/">Start</a></div><div class="menue"><a href="/k">Karte</a></div><div class="inhalt"><h2
    data-main>Der Weg zum See</h2><p data-main>Der Weg beginnt am Bahnhof. Er steigt langsam an und führt durch den
    Wald.</p><p data-main>Nach einer Stunde sieht man das Wasser. Dort steht auch eine Bank.</p></div><div class="fuss">
    <a href="/i">Impressum</a></div><div class="fuss"><a href="/d">Datenschutz</a></div>""",
    """<div class="x1"><a href="/">Home</a></div><div class="x2"><a href="/r">Recipes</a></div><div class="x3"><h1 data-main>
    Onion soup</h1><p data-main>Slice the onions and fry them slowly in butter. This takes half an hour.</p><p data-main>
    Add stock and wine, then let it simmer. Serve it with bread and cheese.</p></div><div class="x4"><a href="/p">Print</a>
    </div><div class="x5"><a href="/t">Terms</a></div>""",
)
